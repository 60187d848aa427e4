"""Structured Streaming jobs that incrementally update tables in a store."""
