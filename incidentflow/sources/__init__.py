"""Inputs: stored tables, the message topic (batch, stream, publish) and CSV export files."""
