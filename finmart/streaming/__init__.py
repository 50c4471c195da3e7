"""Structured Streaming jobs that keep the warehouse and live indicators up to date."""
