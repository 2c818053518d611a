"""Writers: the append-only raw table and the published fact table."""
