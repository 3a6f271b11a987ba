"""Structured Streaming jobs, all restartable from their checkpoints."""
