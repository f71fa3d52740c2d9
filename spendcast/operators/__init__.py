"""Reusable DataFrame operators: reshaping, ranking and splits, updates, profiling, models."""
