"""Structured Streaming jobs over archive files as they land."""
