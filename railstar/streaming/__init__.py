"""Structured Streaming versions of the batch loads, for feeds that arrive continuously."""
