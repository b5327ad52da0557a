"""An as-of join that handles data skew on a single key or even a single timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, spark_partition_id, struct, when

from stardelta.operators.relational import lookup_join, shuffle_partition_count
from stardelta.sources.scratch import store


def as_of_join(timeline: DataFrame) -> DataFrame:
    """Match each query ``row`` to the latest earlier ``answer_row`` with the same key.

    The timeline has a fixed-size ``key`` and a ``time`` (both non-null), an ``is_answer`` flag that is false
    for query rows, a ``precedence`` that breaks timestamp ties (highest wins), and a unique ``row``. An answer
    must be strictly earlier than the query to match. If there is no match, ``answer_row`` is null.

    The timeline is range-partitioned evenly, so one key may span several partitions. Each partition is
    forward-filled in its own task, starting from the last answer in the preceding partitions.
    """
    sort_cols = ["key", "time", "is_answer", "precedence", "row"]
    partitioned = store(
        timeline.select(sort_cols)
        .repartitionByRange(*sort_cols)
        .withColumn("range", spark_partition_id())
    )
    latest_answer = F.max(when(col("is_answer"), struct(*sort_cols)))

    # This unpartitioned window is safe because it has only one row per range.
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_answers = partitioned.groupBy("range").agg(latest_answer.alias("last"))
    preceding_answers = last_answers.select(
        "range", F.max("last").over(preceding_window).alias("carried")
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    queries = partitioned.withColumn("seen", latest_answer.over(running_window)).where(
        ~col("is_answer")
    )
    queries = lookup_join(
        queries,
        preceding_answers,
        "range",
        "inner",
        shuffle_partition_count(timeline.sparkSession),
    )
    answer = coalesce("seen", "carried")
    return queries.select(
        "row", when(answer["key"] == col("key"), answer["row"]).alias("answer_row")
    )
