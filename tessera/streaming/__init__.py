"""Structured Streaming jobs that keep per-key state in an upserted table."""
