"""Structured Streaming jobs that incrementally update tables from new orders and change events."""
