"""Stateful jobs: they write the zones, keep the catalog tables and log every stage run."""
