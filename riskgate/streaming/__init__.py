"""Structured Streaming jobs that resume from their checkpoints with exactly-once semantics."""
