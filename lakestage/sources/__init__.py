"""I/O for datasets, uploaded files, catalog tables and scratch space."""
