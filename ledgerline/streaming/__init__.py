"""Structured Streaming versions of the loads and of the monthly totals."""
