"""Structured Streaming jobs over the revision change stream."""
