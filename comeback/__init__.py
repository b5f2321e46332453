"""Repeat-purchase analytics on Spark: predict per-buyer probabilities from a raw event log."""

__version__ = "0.1.0"
