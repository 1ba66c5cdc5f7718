"""Structured Streaming jobs over till lines arriving as files."""
