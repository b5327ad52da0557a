"""Document-level filters for quality, toxicity and licences."""
