"""Structured Streaming jobs for incoming archive files and the change feed."""
