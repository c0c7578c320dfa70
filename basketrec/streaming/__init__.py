"""Structured Streaming jobs. Each can be stopped and resumed, and none drops late rows."""
