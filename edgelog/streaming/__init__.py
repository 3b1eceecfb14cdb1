"""Structured Streaming jobs that update tables incrementally as logs arrive."""
