"""Structured Streaming jobs over arriving call-pair files."""
