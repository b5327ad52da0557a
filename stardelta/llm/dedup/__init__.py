"""Near-duplicate detection for text and embeddings."""
