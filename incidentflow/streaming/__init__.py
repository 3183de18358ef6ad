"""Structured Streaming transformations and the streaming jobs built on them."""
