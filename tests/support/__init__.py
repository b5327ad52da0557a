"""Shared test utilities: sample tables, brute-force reference implementations and result comparison helpers."""
