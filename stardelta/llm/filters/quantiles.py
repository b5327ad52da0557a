"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, 2019), as DataFrames.

A sketch counts values in buckets that grow geometrically, one row per bucket. Its size depends on
the range of the values, not on their number. Sketches merge by adding counts, so they support partial
aggregation before a shuffle and are independent of input order and partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sentinel index far below all other buckets, so that its value underflows to zero.
ZERO_BUCKET = -(10**6)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per group from a column of finite, non-negative values. Nulls are ignored."""
    bucket = when(
        col(value_col) > 0, ceil(log(value_col) / math.log(BUCKET_GROWTH_FACTOR))
    ).otherwise(ZERO_BUCKET)
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(count("*").alias("n_values"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, to roll up finer-grained groups or combine several runs."""
    return sketches.groupBy(*group_cols, "bucket").agg(
        F.sum("n_values").alias("n_values")
    )


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and one column per named quantile for each sketch.

    Each estimate is the smallest bucket value whose cumulative fraction reaches the quantile.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("n_values").over(window.orderBy("bucket")) / F.sum(
        "n_values"
    ).over(window)
    bucket_value = (
        2 * F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = (
        F.min(when(col("reached") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*group_cols)
        .agg(F.sum("n_values").alias("n_values"), *estimates)
    )
