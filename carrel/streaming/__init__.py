"""Streaming versions of the load, staging and dashboard jobs, plus feed monitoring."""
