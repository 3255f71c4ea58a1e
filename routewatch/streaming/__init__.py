"""Structured Streaming jobs: ingestion, running counts and alerts, restartable from checkpoints."""
