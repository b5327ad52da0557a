"""Baselines for benchmarking the deviation model: mean predictors, neighbourhood models and matrix factorisation."""
