"""Structured Streaming versions of the staging jobs."""
