"""Structured Streaming jobs over comment files arriving in a folder."""
