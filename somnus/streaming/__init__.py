"""Structured Streaming jobs over arriving records and requests."""
