"""Structured Streaming jobs on the message feed."""
