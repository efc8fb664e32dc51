"""Structured Streaming jobs that incrementally update tables as filings and reports arrive."""
