"""Boosted trees on MLlib: training, early stopping, cross-validation and hyperparameter search."""
