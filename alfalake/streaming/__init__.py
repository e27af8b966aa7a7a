"""Structured Streaming jobs for the JSON event inbox."""
