"""Structured Streaming jobs: ingesting pages as they are fetched and keeping
the current tables up to date while history batches arrive late or twice."""
