"""Structured Streaming jobs: ingest, history loads, fact refresh and live reports.

Every stream keeps a checkpoint, so a restart from it neither loses nor
repeats input.  Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer whose output for a batch id is overwritten, not
appended, when Spark replays that batch after a failure.
"""
