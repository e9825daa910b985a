"""Structured Streaming jobs: log lines to clean hits and visits, refund changes to history."""
