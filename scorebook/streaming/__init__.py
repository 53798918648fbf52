"""Structured Streaming jobs that update tables incrementally and resume from their checkpoints."""
