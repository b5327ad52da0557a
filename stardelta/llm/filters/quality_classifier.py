"""Text quality classifier trained on trusted documents and the unlabelled corpus, with no negative labels.

Training has three steps. First, a ranking model scores the corpus by similarity to half of the trusted
documents. Next, the class prior (the fraction of high-quality text in the corpus) is estimated from
those scores and the held-out half. The final model then uses that prior to minimise the non-negative
PU risk. Each fit covers the whole corpus: one model per shard is trained in parallel against the
broadcast positives, and the weights are averaged.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, xxhash64

from stardelta.limits import count_partitions
from stardelta.llm.filters.positive_unlabelled import estimate_prior, minimise_pu_risk
from stardelta.llm.filters.style import (
    N_STYLE_FEATURES,
    N_RAMPS,
    extract_style_features,
    encode_piecewise_linear,
)
from stardelta.llm.filters.training import join_sampled_labels, logistic
from stardelta.llm.support.arrays import from_matrix, to_matrix
from stardelta.llm.support.kernels import map_texts
from stardelta.llm.support.rows import hash_bucket
from stardelta.operators.sized import SizedFrame
from stardelta.sources.scratch import store

THRESHOLD = 0.5
# Placeholder until the class prior is estimated; the ranking does not depend on its value.
NEUTRAL_PRIOR = 0.5
N_SCORE_BINS = 200
MIN_POSITIVES = 10


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality model.

    Attributes:
        max_positives: maximum number of trusted documents to train on.
        shard_rows: number of unlabelled documents per training task.
        n_steps: number of gradient descent steps, each over a full shard.
        l2: L2 penalty, added to a term that shrinks as the number of positives grows.
        prior_margin: fraction by which the estimated prior is reduced for training. An underestimate only
            dampens the top scores, whereas an overestimate forces the model to accept low-quality text.
    """

    max_positives: int = 20_000
    shard_rows: int = 40_000
    n_steps: int = 300
    l2: float = 2e-3
    prior_margin: float = 0.05


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Weights for piecewise-linear style features (bias last) and the estimated fraction of high-quality text."""

    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> Self:
        """Train on all ``doc_id, text`` rows, using the ``doc_id`` values in ``trusted`` as positive labels.

        Duplicates count once, and a null id is never trusted. With fewer than ``MIN_POSITIVES`` distinct
        trusted texts, training is skipped: every text scores 0.5 and passes the default threshold.
        """
        features_col = map_texts(
            lambda texts: from_matrix(extract_style_features(texts)),
            "array<float>",
            "text",
        )
        features = store(docs.select("doc_id", features_col.alias("style")))
        sample = join_sampled_labels(
            features, trusted.select("doc_id").distinct(), settings.max_positives
        )
        sample = (
            sample.select("style")
            .distinct()
            .orderBy(xxhash64("style"))
            .limit(settings.max_positives)
            .toArrow()
        )
        if len(sample) < MIN_POSITIVES:
            return cls(np.zeros(N_STYLE_FEATURES * N_RAMPS + 1), NEUTRAL_PRIOR)

        positives = to_matrix(sample["style"])
        unlabelled = SizedFrame.store(features.select("style").distinct())
        ranking_weights = _fit_shards(
            positives[::2], unlabelled, NEUTRAL_PRIOR, settings
        )
        prior = _estimate_quality_prior(
            ranking_weights, positives[1::2], unlabelled.rows
        )
        return cls(
            _fit_shards(
                positives, unlabelled, prior * (1 - settings.prior_margin), settings
            ),
            prior,
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as an empty string."""
        weights = self.weights
        return map_texts(
            lambda texts: _score_style_features(extract_style_features(texts), weights),
            "double",
            text,
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, preserving all columns."""
        return docs.where(self.score() >= threshold)


def _score_style_features(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return logistic(
        (encode_piecewise_linear(features) * weights[:-1]).sum(axis=1) + weights[-1]
    )


def _estimate_quality_prior(
    ranking_weights: np.ndarray, holdout_positives: np.ndarray, unlabelled: DataFrame
) -> float:
    def to_bins(features: np.ndarray) -> np.ndarray:
        return np.rint(
            _score_style_features(features, ranking_weights) * (N_SCORE_BINS - 1)
        ).astype(np.int32)

    @arrow_udf("int")
    def score_bin(features: pa.Array) -> pa.Array:
        return pa.array(to_bins(to_matrix(features)))

    histogram = (
        unlabelled.select(score_bin("style").alias("bin"))
        .groupBy("bin")
        .count()
        .toArrow()
    )
    unlabelled_counts = np.bincount(histogram["bin"], histogram["count"], N_SCORE_BINS)
    return estimate_prior(
        np.bincount(to_bins(holdout_positives), None, N_SCORE_BINS), unlabelled_counts
    )


def _fit_shards(
    positives: np.ndarray,
    unlabelled: SizedFrame,
    prior: float,
    settings: QualitySettings,
) -> np.ndarray:
    broadcast_positives = unlabelled.spark.sparkContext.broadcast(positives)
    l2 = settings.l2 + 0.5 / len(positives)

    def fit_shard(shard: pa.Table) -> pa.Table:
        # Sort the rows so that floating-point rounding does not depend on input order.
        features = np.unique(to_matrix(shard["style"]), axis=0)
        weights = minimise_pu_risk(
            encode_piecewise_linear(broadcast_positives.value),
            encode_piecewise_linear(features),
            prior,
            l2,
            settings.n_steps,
        )
        return pa.table({"position": np.arange(len(weights)), "weight": weights})

    n_shards = count_partitions(unlabelled.n_rows, settings.shard_rows)
    shards = unlabelled.rows.withColumn(
        "shard", hash_bucket(n_shards, "style")
    ).repartitionById(n_shards, "shard")
    shard_weights = shards.groupBy("shard").applyInArrow(
        fit_shard, "position long, weight double"
    )
    mean_weights = shard_weights.groupBy("position").agg(
        F.round(avg("weight"), 9).alias("weight")
    )
    return mean_weights.toArrow().sort_by("position")["weight"].to_numpy()
