"""Structured Streaming jobs over the daily feeds."""
