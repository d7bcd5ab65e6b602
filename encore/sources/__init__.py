"""Readers and writers for tables, delivered files and training logs."""
