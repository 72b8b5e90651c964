"""Structured Streaming jobs that accept arbitrarily late claims and resume from their checkpoints."""
