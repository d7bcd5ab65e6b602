"""Incremental updates to stored tables as new catalog files and plays arrive."""
