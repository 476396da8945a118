"""Structured Streaming loads of the request feed."""
