"""Replay models: boosted trees and embedding networks, fitted and scored on Spark."""
