"""Structured Streaming jobs: continuous landing ingest and control totals."""
