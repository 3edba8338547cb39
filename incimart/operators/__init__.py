"""Reusable DataFrame operators: null-safe lookups, ordered deduplication, key numbering, profiles
and statistics."""
