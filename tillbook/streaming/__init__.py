"""Structured Streaming versions of the daily close and the low-stock alerts."""
