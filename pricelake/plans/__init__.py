"""End-to-end jobs: fact build, daily ingest, history load, replays and merges."""
