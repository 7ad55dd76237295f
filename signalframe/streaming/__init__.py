"""Structured Streaming jobs that incrementally update tables from live feeds."""
