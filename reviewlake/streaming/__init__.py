"""Structured Streaming jobs over arriving Google review snapshot rows."""
