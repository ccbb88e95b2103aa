"""Structured Streaming jobs that incrementally update tables as transactions, messages and exports arrive."""
