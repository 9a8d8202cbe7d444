"""Structured Streaming jobs that keep the stored tables current."""
