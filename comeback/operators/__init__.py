"""Reusable DataFrame operators: cleaning, features, transforms, sampling and metrics."""
