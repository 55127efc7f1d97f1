"""Structured Streaming jobs: file ingestion and incremental star maintenance."""
