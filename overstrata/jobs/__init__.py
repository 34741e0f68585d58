"""Batch jobs that read extracts or account tables and write their output to storage."""
