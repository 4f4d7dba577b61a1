"""Structured Streaming forms of the jobs: file and queue sources, keyed state, idempotent sinks."""
