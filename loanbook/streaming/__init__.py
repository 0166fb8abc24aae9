"""Structured Streaming jobs over daily landing folders."""
