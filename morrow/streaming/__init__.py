"""Structured Streaming jobs that incrementally update tables as new log records arrive."""
