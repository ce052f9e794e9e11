"""Structured Streaming jobs: ingest, resume, exactly-once landing and stateful streams."""
