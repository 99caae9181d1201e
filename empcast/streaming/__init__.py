"""Structured Streaming forms of the batching, ingest, scoring and tally jobs."""
