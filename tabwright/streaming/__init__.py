"""Continuous jobs on Structured Streaming."""
