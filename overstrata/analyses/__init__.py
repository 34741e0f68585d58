"""Overdraft analyses, implemented as declarative table specs and DataFrame transformations."""
