"""Reusable DataFrame operators: deduplication, lookups, type-2 history, sketches."""
