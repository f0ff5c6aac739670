"""Structured Streaming flows that update tables incrementally and resume from checkpoints."""
