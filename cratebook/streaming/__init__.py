"""Structured Streaming jobs that update tables as rows, files and requests arrive."""
