"""Structured Streaming jobs over export lines. Each run processes the new data, then stops."""
