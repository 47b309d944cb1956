"""Structured Streaming forms of the file loads."""
