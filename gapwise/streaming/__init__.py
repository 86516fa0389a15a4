"""Structured Streaming jobs over landed raw snapshots."""
