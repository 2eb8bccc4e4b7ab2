"""Structured Streaming jobs: topic ingest, streamed feed decode, streamed hourly counts."""
