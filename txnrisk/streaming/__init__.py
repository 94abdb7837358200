"""Structured Streaming jobs over landed transaction files."""
