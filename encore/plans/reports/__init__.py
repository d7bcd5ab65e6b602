"""Exploratory analysis, profiling and validation of the input tables."""
