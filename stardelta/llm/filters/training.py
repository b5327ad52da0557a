"""Training utilities for the quality and toxicity classifiers: folds, label sampling and the logistic function."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


@dataclass(frozen=True)
class Fold:
    """A deterministic fold: documents where the CRC-32 of the id string modulo ``n_folds`` equals ``remainder``."""

    n_folds: int
    remainder: int

    def holds(self) -> Column:
        """Return whether the row's ``doc_id`` is in this fold. Null ids belong to no fold."""
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.n_folds
        ).eqNullSafe(self.remainder)


def join_sampled_labels(df: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Inner join ``df`` to at most ``max_labels`` labels, sampled deterministically by a hash of ``doc_id``."""
    sample = (
        labels.where(col("doc_id").isNotNull())
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    return df.join(broadcast(sample), "doc_id")


def logistic(logits: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
