"""Readers and writers for the zones, and executor-side HTTP fetching."""
