"""Overdraft analytics for bank deposit-account extracts, on Apache Spark."""

__version__ = "0.1.0"
