"""Recommendations from pairwise rating deviations, on Spark."""
