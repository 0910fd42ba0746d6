"""Structured Streaming jobs for files that arrive between full releases."""
