"""Shared utilities for the corpus operators: Arrow kernels, word hashing, ragged arrays and row ids."""
