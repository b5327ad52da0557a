"""DataFrame transformations for training, prediction, ranking and evaluation."""
