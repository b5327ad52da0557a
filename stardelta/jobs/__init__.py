"""Batch jobs that write to storage: recommendation, ingestion and model maintenance."""
