"""Readers and writers for Parquet tables, text exports, published results and intermediate tables."""
