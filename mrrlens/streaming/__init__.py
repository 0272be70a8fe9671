"""Structured Streaming jobs over the corrections feed."""
