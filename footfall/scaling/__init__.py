"""Utilities for exact joins, window functions and rankings on heavily skewed keys."""
