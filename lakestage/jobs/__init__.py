"""Batch jobs for the health data lake. They take DataFrames and datasets, not hardcoded paths."""
