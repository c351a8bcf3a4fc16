"""Forecasting models: gradient-boosted trees, hyperparameter search and a seasonal baseline."""
