"""Structured Streaming jobs over arriving wine rows."""
