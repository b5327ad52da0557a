"""Encoding, counting and batching tokens."""
