"""Structured Streaming jobs that process incoming extract and refresh files."""
