"""Structured Streaming queries over the trade and alert topics."""
