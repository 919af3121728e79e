"""Streaming and incremental variants of the jobs (Structured Streaming)."""
