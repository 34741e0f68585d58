"""Reusable DataFrame operators for the analyses and jobs."""
