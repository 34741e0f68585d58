"""Readers and data cleaning for input tables and delivered CSV extracts."""
