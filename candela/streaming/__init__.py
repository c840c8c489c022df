"""Structured Streaming jobs over landed trade messages."""
