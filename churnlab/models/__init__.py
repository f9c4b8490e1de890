"""Lasso path with cross-validation, regression forests, metrics."""
