"""Model evaluation on held-out ratings, and experiments that train multiple models."""
