"""Reusable DataFrame operators: deduplication, sequence windows, as-of and range joins."""
