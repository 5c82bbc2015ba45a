"""Structured Streaming jobs: the batch rules applied continuously to arriving files."""
