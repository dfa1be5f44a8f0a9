"""Incremental deduplication: an idempotent upsert store for arriving snapshots, and
Structured Streaming jobs that feed it."""
