"""Feature tables for training and scoring the individual models."""
