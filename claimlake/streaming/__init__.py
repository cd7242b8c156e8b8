"""Structured Streaming jobs. Late data is never dropped, and processing is exactly-once across restarts."""
