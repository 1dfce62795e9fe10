"""Structured Streaming jobs: the change-capture load and running change counts over arriving log files."""
