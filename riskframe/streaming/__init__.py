"""Structured Streaming jobs that ingest, score and monitor payments as they arrive."""
