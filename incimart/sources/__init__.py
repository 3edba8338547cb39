"""Readers of the incident extracts and lookups, and the writer that publishes output tables."""
