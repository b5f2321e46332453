"""Pipelines composed from the operators, including the end-to-end prediction run."""
