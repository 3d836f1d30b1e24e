"""Structured Streaming jobs over the daily feed as it lands."""
