"""Structured Streaming jobs over the circulation event log."""
