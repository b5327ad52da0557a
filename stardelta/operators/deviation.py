"""The pairwise-deviation model (weighted Slope One; Lemire and Maclachlan, 2005).

For two movies i and j, ``cardinality`` counts the pairs of ratings given to both by the same user,
and ``diff_sum`` sums their differences, i minus j. The deviation is ``diff_sum / cardinality``. The
model stores sums rather than means: they can be updated incrementally as ratings are added or removed,
and for half-star ratings they are exact, so results do not depend on partitioning.
Only the upper triangle (``movie_i < movie_j``) is stored; the lower triangle is derived by symmetry.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from stardelta.functions.ratings import (
    CELL_KEYS,
    MAX_RATING,
    MIN_RATING,
    PAIR_KEYS,
    is_valid_rating,
)
from stardelta.operators.profiles import PROFILE_COLUMNS, PROFILE_SCHEMA, Profiles
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.co_rating import (
    CellFormula,
    co_rating_matrix,
    co_rating_sums,
)
from stardelta.operators.tiles.half_matrix import HalfMatrix
from stardelta.sources import files
from stardelta.sources.partitioning import BY_TARGET, BY_USER, PARTITION_COLUMN
from stardelta.sources.scratch import unique_name

CELLS_SCHEMA = "movie_i long, movie_j long, diff_sum double, cardinality long"
MANIFEST_NAME = "model.json"
# Above this fraction of all movies, a filter would retain most cells and is not worth the extra pass.
FEW_MOVIES_SHARE = 0.25

# One user's contribution to a cell, as (factor, profile column for movie i, profile column for movie j).
DEVIATION_CELL = CellFormula(
    {
        "diff_sum": [
            (1.0, "rating_sum", "n_ratings"),
            (-1.0, "n_ratings", "rating_sum"),
        ],
        "cardinality": [(1.0, "n_ratings", "n_ratings")],
    },
    counts=["cardinality"],
    signed=["diff_sum"],
)

# The terms of a prediction, as (factor, profile column for the rated movie, cell column).
# The prediction is numerator / support: the mean of deviation + rating, weighted by cardinality.
PREDICTION_SUMS = {
    "numerator": [(1.0, "n_ratings", "diff_sum"), (1.0, "rating_sum", "cardinality")],
    "support": [(1.0, "n_ratings", "cardinality")],
}


@dataclass(frozen=True)
class DeviationModel:
    """The user profiles and deviation matrix used to predict ratings.

    Attributes:
        profiles: each user's aggregated ratings.
        matrix: the deviation matrix, where ``movie_i`` is the target movie and ``movie_j`` the rated movie.
        scale: the range that predictions are clipped to.
    """

    profiles: Profiles
    matrix: HalfMatrix
    scale: tuple[float, float] = (MIN_RATING, MAX_RATING)

    @classmethod
    def fit(cls, ratings: DataFrame, path: str | None = None) -> Self:
        """Train a model on the valid ratings.

        If ``path`` is given, the model is saved there for ``load``. The path must not already contain a model.
        """
        if path and cls.is_stored(ratings.sparkSession, path):
            raise FileExistsError(f"A model exists already in {path}")
        attempt_id = unique_name("attempt")
        profiles = Profiles.of(
            ratings.where(is_valid_rating()),
            path=path and f"{path}/{attempt_id}/profiles",
        )
        cells = SizedFrame.store(
            deviation_cells(profiles), path=path and f"{path}/{attempt_id}/cells"
        )
        model = cls.from_cells(profiles, cells)
        if path:
            model._write_manifest(path, attempt_id, for_serving=False)
        return model

    @classmethod
    def deploy(cls, ratings: DataFrame, path: str) -> Self:
        """Load the model at ``path``. If none exists, first train and save one optimised for serving many small batches.

        Profiles are partitioned by user, and the full matrix by target movie.
        """
        spark = ratings.sparkSession
        if not cls.is_stored(spark, path):
            model = cls.from_profiles(Profiles.of(ratings.where(is_valid_rating())))
            attempt_id = unique_name("attempt")
            profiles, matrix = model.profiles, model.matrix
            BY_USER.write(
                profiles.rows.select(PROFILE_COLUMNS),
                f"{path}/{attempt_id}/profiles",
                profiles.n_rows,
            )
            BY_TARGET.write(
                matrix.whole(), f"{path}/{attempt_id}/cells", 2 * matrix.cells.n_rows
            )
            model._write_manifest(path, attempt_id, for_serving=True)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. A partially written model is treated as missing."""
        manifest = files.read_json(spark, f"{path}/{MANIFEST_NAME}")
        data_path = f"{path}/{manifest['attempt']}"
        partition_ddl = f", {PARTITION_COLUMN} int" if manifest["for_serving"] else ""
        profile_rows = spark.read.schema(PROFILE_SCHEMA + partition_ddl).parquet(
            f"{data_path}/profiles"
        )
        cells = spark.read.schema(CELLS_SCHEMA + partition_ddl).parquet(
            f"{data_path}/cells"
        )
        upper_triangle = (
            cells.where(col("movie_i") < col("movie_j")).drop(PARTITION_COLUMN)
            if partition_ddl
            else cells
        )
        matrix = HalfMatrix(
            SizedFrame(rows=upper_triangle, **manifest["cells"]),
            DEVIATION_CELL.signed,
            cells if partition_ddl else None,
        )
        return cls(Profiles(rows=profile_rows, **manifest["profiles"]), matrix)

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a fully written model."""
        try:
            files.read_json(spark, f"{path}/{MANIFEST_NAME}")
        except (FileNotFoundError, ValueError):
            return False
        return True

    @classmethod
    def from_profiles(cls, profiles: Profiles, reused: bool = False) -> Self:
        """Train one model per scenario from existing profiles.

        Set ``reused`` if the matrix will be read more than once, to avoid recomputing it.
        """
        return cls(profiles, co_rating_matrix(profiles, DEVIATION_CELL, reused))

    @classmethod
    def from_cells(cls, profiles: Profiles, cells: SizedFrame) -> Self:
        """Build a model from precomputed upper-triangle cells."""
        return cls(profiles, HalfMatrix(cells, DEVIATION_CELL.signed))

    def with_profiles(self, profiles: Profiles) -> Self:
        """Return a model with the same matrix and different profiles, such as new users or a subset of users."""
        return replace(self, profiles=profiles)

    def around(self, df: DataFrame) -> Self:
        """Return a model with at least the cells whose target or rated movie matches a ``movie_id`` in ``df``."""
        movies = SizedFrame.store(df.select("movie_id").distinct())
        if movies.n_rows > FEW_MOVIES_SHARE * self.profiles.n_movies:
            return self
        return replace(self, matrix=self.matrix.around(movies))

    def pruned(self, min_cardinality: int) -> Self:
        """Return a model without the cells whose cardinality is below ``min_cardinality``."""
        retained_cells = self.matrix.half().where(col("cardinality") >= min_cardinality)
        return replace(
            self,
            matrix=replace(
                self.matrix,
                cells=self.matrix.cells.with_rows(retained_cells),
                by_target=None,
            ),
        )

    def deviations(self) -> DataFrame:
        """Return ``movie_i, movie_j, deviation, cardinality`` for both orderings of each movie pair."""
        return self.matrix.whole().select(*CELL_KEYS, deviation(), "cardinality")

    def _write_manifest(self, path: str, attempt_id: str, for_serving: bool) -> None:
        sizes = {"profiles": self.profiles.sizes, "cells": self.matrix.cells.sizes}
        manifest = {"attempt": attempt_id, "for_serving": for_serving} | sizes
        files.write_json(self.profiles.spark, f"{path}/{MANIFEST_NAME}", manifest)


def deviation() -> Column:
    """Return a cell's mean rating difference, or null if its cardinality is zero."""
    return try_divide("diff_sum", "cardinality").alias("deviation")


def deviation_cells(profiles: Profiles) -> DataFrame:
    """Compute the upper triangle of the deviation matrix from the given profiles."""
    return co_rating_sums(profiles, DEVIATION_CELL)


def compute_cell_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the deltas to add to a matrix when some users' ratings change from ``before`` to ``after``.

    Both DataFrames must contain all ratings of those users and no others. Since after x after - before x before
    equals change x after + before x change, the delta for two unchanged movies is exactly 0.
    """
    signed_dfs = (
        df.select(*PAIR_KEYS, "rating", lit(sign).alias("sign"))
        for df, sign in ((before, -1), (after, 1))
    )
    sign = col("sign")
    weights = {
        "before": (sign < 0).cast("int"),
        "after": (sign > 0).cast("int"),
        "change": sign,
    }
    counts = [
        F.sum(weight).alias(f"{state}_n_ratings") for state, weight in weights.items()
    ]
    totals = [
        F.sum(weight * col("rating")).alias(f"{state}_rating_sum")
        for state, weight in weights.items()
    ]
    profiles = Profiles.store(
        DataFrame.unionByName(*signed_dfs).groupBy(*PAIR_KEYS).agg(*counts, *totals)
    )
    products = [("change", "after"), ("before", "change")]
    sums = {
        name: [
            (factor, f"{left}_{i}", f"{right}_{j}")
            for left, right in products
            for factor, i, j in terms
        ]
        for name, terms in DEVIATION_CELL.sums.items()
    }
    return co_rating_sums(profiles, replace(DEVIATION_CELL, sums=sums))


def add_cells(cells: DataFrame) -> DataFrame:
    """Sum matrix cells and their deltas by key, dropping cells with no remaining support."""
    totals = cells.groupBy(*CELL_KEYS).agg(
        F.sum("diff_sum").alias("diff_sum"), F.sum("cardinality").alias("cardinality")
    )
    return totals.where(col("cardinality") > 0)
