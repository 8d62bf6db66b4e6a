"""Structured Streaming jobs over the arriving purchase feed."""
