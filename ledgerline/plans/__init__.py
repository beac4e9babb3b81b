"""The queries: loads, checks and reports, expressed as DataFrame plans."""
