"""Structured Streaming jobs over the kill feed."""
