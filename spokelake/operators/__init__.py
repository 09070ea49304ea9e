"""Shared DataFrame operators, all designed to handle skewed keys."""
