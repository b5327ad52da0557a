"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

Labelled texts are hash-partitioned into shards, each shard is fitted with FTRL-Proximal in its own task,
and Spark averages the weights. The L1 penalty keeps the model small enough to broadcast, so a
corpus is scored without a shuffle.

Feature weights are non-negative, so benign words cannot offset toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, octet_length

from stardelta.limits import count_partitions
from stardelta.llm.filters.ftrl import Ftrl, FtrlSettings
from stardelta.llm.filters.training import join_sampled_labels, logistic
from stardelta.llm.support.arrays import HashIndex, distinct_per_row
from stardelta.llm.support.kernels import (
    map_texts,
    cache_per_worker,
    iter_sub_batches,
    encode_utf8,
)
from stardelta.llm.support.rows import hash_bucket
from stardelta.llm.support.words import PUNCTUATION_AND_SPACE, Words
from stardelta.operators.sized import SizedFrame

# Word offsets for each feature pattern: a unigram, a bigram, a trigram and two skip-grams.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
# A feature's value saturates at an average of one occurrence per this many words; rarer features are scaled down.
SEGMENT_WORDS = 256
# The prior log odds of toxicity.
PRIOR_LOGIT = -3.0
THRESHOLD = 0.3
# Pseudocount added to each feature's clean-text count, so that a few chance occurrences do not inflate its lift.
UNSEEN_CLEAN_TEXTS = 2

# The feature indices and values of one text.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    Attributes:
        max_examples: maximum number of labelled documents to train on.
        max_weights: maximum model size; if more weights remain after regularisation, the largest are kept.
        shard_bytes: target bytes of training text per task.
        n_passes: number of epochs per shard.
        min_lift: minimum ratio of a feature's frequency in toxic texts to that in clean texts for it to get a weight.
        dropout: fraction of features dropped per step, which spreads weight over all predictive words, even redundant ones.
        phrase_value: scale of multi-word features relative to unigrams; there are many more, so they need more evidence.
    """

    max_examples: int = 40_000
    max_weights: int = 500_000
    shard_bytes: int = 16 << 20
    n_passes: int = 16
    min_lift: float = 6.0
    dropout: float = 0.5
    phrase_value: float = 0.3
    ftrl: FtrlSettings = FtrlSettings()
    seed: int = 0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted sparse logistic regression: feature hashes, their weights and the bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Train on the ``doc_id, text`` rows whose ``toxic`` value in ``labels`` is 0 or 1.

        Other labels and null ids are ignored. Texts are deduplicated, and conflicting labels
        are averaged. A model trained without labels classifies nothing as toxic.
        """
        mean_label = avg("toxic").alias("toxic")
        doc_labels = (
            labels.where(col("toxic").isin(0, 1)).groupBy("doc_id").agg(mean_label)
        )
        sample = join_sampled_labels(
            docs.select("doc_id", encode_utf8("text").alias("text")),
            doc_labels,
            settings.max_examples,
        )
        examples = SizedFrame.store(sample.groupBy("text").agg(mean_label)).rows
        n_shards = count_partitions(
            examples.agg(F.sum(octet_length("text"))).first()[0] or 0,
            settings.shard_bytes,
        )

        shards = examples.withColumn("shard", hash_bucket(n_shards, "text")).groupBy(
            "shard"
        )
        shard_weights = shards.applyInArrow(
            lambda shard: _fit_shard(shard, settings), "feature long, weight double"
        )
        mean_weights = shard_weights.groupBy("feature").agg(
            F.round(F.sum("weight") / n_shards, 9).alias("weight")
        )
        is_bias = col("feature").isNull()
        table = (
            mean_weights.orderBy(is_bias.desc(), desc("weight"), "feature")
            .limit(settings.max_weights + 1)
            .toArrow()
        )
        bias = PRIOR_LOGIT + sum(table["weight"][:1].to_pylist())
        return cls(
            table["feature"][1:].to_numpy().view(np.uint64),
            table["weight"][1:].to_numpy(),
            bias,
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the toxicity probability of the full text. A null or empty text gets the lowest possible score."""
        get_index = cache_per_worker(spark, HashIndex, self.features)
        weights = self.weights
        bias = self.bias

        def score_texts(texts: list[bytes]) -> np.ndarray:
            row_indices, features, values = _build_feature_matrix(texts, get_index())
            return logistic(
                bias + np.bincount(row_indices, weights[features] * values, len(texts))
            )

        return map_texts(score_texts, "double", text)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, with all columns."""
        return docs.where(self.score(docs.sparkSession) < threshold)


def _hash_features(texts: list[bytes]) -> tuple[np.ndarray, Words]:
    """Return one hash per word and pattern, in word order, and the tokenized words. Only unigram hashes are odd."""
    words = Words(texts, PUNCTUATION_AND_SPACE, fold_case=True)
    hashes = [
        words.grams(pattern) >> 1 << 1 | np.uint64(len(pattern) == 1)
        for pattern in NGRAM_OFFSETS
    ]
    return np.column_stack(hashes).ravel(), words


def _build_feature_matrix(
    texts: list[bytes], index: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix of texts by indexed features: ascending row indices, column indices and values."""
    hashes, words = _hash_features(texts)
    positions, features = index.find(hashes)
    packed_indices, counts = np.unique(
        words.owners()[positions // len(NGRAM_OFFSETS)] << 32 | features,
        return_counts=True,
    )
    row_indices, features = np.divmod(packed_indices, 1 << 32)
    return (
        row_indices,
        features,
        np.sqrt(np.minimum(counts * SEGMENT_WORDS / words.counts[row_indices], 1)),
    )


def _select_features(toxic_texts: pa.ChunkedArray) -> np.ndarray:
    """Return the features that occur in at least two toxic texts. Rarer features would only overfit."""
    hash_batches = [np.empty(0, np.uint64)]
    for (texts,) in iter_sub_batches(toxic_texts):
        hashes, words = _hash_features(texts)
        hash_batches.append(
            distinct_per_row(hashes, words.bounds * len(NGRAM_OFFSETS))[0]
        )
    sorted_hashes = np.concatenate(hash_batches)
    sorted_hashes.sort()
    return np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])


def _iter_sparse_rows(
    all_texts: pa.ChunkedArray, index: HashIndex
) -> Iterator[SparseRow]:
    for (texts,) in iter_sub_batches(all_texts):
        row_indices, features, values = _build_feature_matrix(texts, index)
        for start, end in pairwise(
            np.searchsorted(row_indices, np.arange(len(texts) + 1))
        ):
            yield features[start:end].astype(np.int32), values[start:end].astype(
                np.float32
            )


def _drop_neutral_features(
    rows: list[SparseRow], labels: np.ndarray, n_features: int, min_lift: float
) -> list[SparseRow]:
    """Drop features below ``min_lift``. Small weights on common words would otherwise accumulate in long texts."""
    toxic_counts = np.zeros(n_features)
    clean_counts = np.full(n_features, float(UNSEEN_CLEAN_TEXTS))
    for (features, _), label in zip(rows, labels):
        toxic_counts[features] += label
        clean_counts[features] += 1 - label
    is_predictive = toxic_counts / (labels.sum() + 1) >= min_lift * clean_counts / (
        (1 - labels).sum() + 1
    )
    return [
        (features[is_predictive[features]], values[is_predictive[features]])
        for features, values in rows
    ]


def _fit_shard(shard: pa.Table, settings: ToxicitySettings) -> pa.Table:
    """Fit weights on one shard, independently of input row order. The bias row has a null ``feature``."""
    labels = shard["toxic"].to_numpy()
    order = pc.sort_indices(shard["text"]).to_numpy()
    selected_features = _select_features(
        shard["text"].filter(pc.greater(shard["toxic"], 0))
    )
    scales = np.where(selected_features & 1, 1.0, settings.phrase_value)
    rows = list(_iter_sparse_rows(shard["text"], HashIndex(selected_features)))
    rows = _drop_neutral_features(
        rows, labels, len(selected_features), settings.min_lift
    )

    bias_index = len(selected_features)
    optimizer = Ftrl(np.append(np.zeros(bias_index), -np.inf), settings.ftrl)
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.n_passes):
        for row_index in rng.permutation(order):
            features, values = rows[row_index]
            keep_mask = rng.random(len(features)) >= settings.dropout
            features = features[keep_mask]
            values = np.concatenate([values[keep_mask] * scales[features], [1]])
            optimizer.learn(
                np.concatenate([features, [bias_index]]),
                values,
                labels[row_index],
                PRIOR_LOGIT,
            )
        optimizer.forget_weak()

    weights = optimizer.weights() * np.append(scales * (1 - settings.dropout), 1)
    nonzero_indices = np.flatnonzero(weights[:bias_index])
    features = pa.array(
        [*selected_features[nonzero_indices].view(np.int64).tolist(), None], pa.int64()
    )
    return pa.table(
        {"feature": features, "weight": weights[np.append(nonzero_indices, bias_index)]}
    )
