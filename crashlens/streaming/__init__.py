"""Structured Streaming jobs that keep the crash tables and rollups current."""
