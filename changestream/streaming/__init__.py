"""Structured Streaming jobs: checkpointed ingest, quarantine, state upserts and streaming aggregates."""
