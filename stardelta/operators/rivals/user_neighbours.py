"""User-based collaborative filtering: users are similar if they give the same movies similar ratings.

An all-pairs comparison is quadratic, so users are only compared within the blocks of signature tables (see
``tiles.signature_tables``). Similarities are exact; only candidate selection is approximate. Tables
are added until the error, measured on a sample against the exact result, is within a given bound.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    stddev,
    struct,
    transform,
    try_divide,
    var_pop,
    xxhash64,
    zip_with,
)

from stardelta.functions.hashing import hash_partition_id
from stardelta.functions.metrics import null_to_zero
from stardelta.functions.ratings import PAIR_KEYS, clip
from stardelta.limits import Limits, count_partitions
from stardelta.operators.profiles import Profiles, mean_rating
from stardelta.operators.relational import lookup_join, with_global_row_number
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.grid import choose_tile_count
from stardelta.operators.tiles.kernels import Kernel, run_tiles, to_arrays
from stardelta.operators.tiles.packing import unpack
from stardelta.operators.tiles.signature_tables import Compare, NeighbourSearch
from stardelta.operators.tiles.sparse import (
    BATCH,
    Arrays,
    Sparse,
    top_k_per_row,
    find_indices,
    multiply,
    position_in_group,
)
from stardelta.sources.scratch import (
    scratch_path,
    short_lived_scratch,
    short_lived_shuffles,
    store,
)

# Decimal precision of mean-centred ratings and similarities, so that floating-point noise counts as 0 or as a tie.
DECIMALS = 12
# The number of users or pairs sampled to estimate the error, and the safety margin in standard errors.
TRIAL_SIZE, TRIAL_MARGIN = 600, 2


def find_nearest_users(
    profiles: Profiles, k: int = 10, min_ratio: float = 0.9, block_size: int = 1_024
) -> DataFrame:
    """Find each user's ``k`` approximate nearest neighbours by the Jaccard similarity of their rated movies.

    The total similarity is at least ``min_ratio`` of that of the exact neighbours, regardless of the number of users.
    """
    users = SizedFrame.store(
        profiles.rows.groupBy("user_id").agg(collect_list("movie_id").alias("movies"))
    )
    features = transform(
        "movies", lambda movie: struct(movie.alias("trait"), lit(1.0).alias("weight"))
    )
    tile_schema = "user_id long, neighbour_id long, similarity double"
    rank_fields = "user_id long, rank int, neighbour_id long"
    compare = _two_stage_search(
        partial(_top_k_by_jaccard, k),
        tile_schema,
        partial(_rank, k),
        f"{rank_fields}, similarity double",
        users,
        k,
    )

    def is_within_tolerance(found: DataFrame, exact: DataFrame) -> bool:
        combined = exact.withColumn("factor", lit(min_ratio)).unionByName(
            found.withColumn("factor", lit(-1))
        )
        return (
            _mean_upper_bound(
                combined.groupBy("user_id").agg(
                    F.sum(col("factor") * col("similarity")).alias("gap")
                )
            )
            <= 0
        )

    validation_sample = users.rows.orderBy(xxhash64("user_id")).limit(TRIAL_SIZE)
    return NeighbourSearch(users, features, compare, block_size).run(
        users, validation_sample, is_within_tolerance
    )


def predict_user_based(
    profiles: Profiles,
    pairs: SizedFrame,
    k: int = 50,
    max_gap: float = 0.1,
    block_size: int = 4_096,
) -> DataFrame:
    """Predict each user-movie pair from the mean-centred ratings of the ``k`` most similar users who rated the movie.

    Users are compared by the cosine similarity of their mean-centred ratings. Every pair with a known user gets a
    ``predicted_rating``, falling back to the user's mean if no neighbour has a positive similarity. The mean absolute
    difference from the exact-neighbour prediction is at most ``max_gap``, regardless of the number of users.

    Each signature table yields up to ``k`` neighbours per pair, which is many times the input size. Pairs are
    therefore processed in batches, and only one batch's neighbours are on disk at a time.
    """
    users = SizedFrame.store(_mean_centre_users(profiles))
    # A user whose ratings are all equal has a zero norm, so their cosine similarity is undefined.
    raters = SizedFrame.store(
        users.rows.where(col("norm") > 10.0**-DECIMALS).drop("mean")
    )
    eligible_pairs = lookup_join(
        pairs.rows.select(*PAIR_KEYS),
        raters.rows.select("user_id"),
        "user_id",
        "left_semi",
        raters.n_rows,
    )
    queries = SizedFrame.store(eligible_pairs)

    def build_query_users(query_pairs: DataFrame) -> DataFrame:
        return (
            query_pairs.groupBy("user_id")
            .agg(collect_list("movie_id").alias("asked"))
            .join(raters.rows, "user_id")
        )

    def is_within_tolerance(found: DataFrame, exact: DataFrame) -> bool:
        combined = exact.unionByName(found.withColumn("departure", -col("departure")))
        return (
            _mean_upper_bound(
                combined.groupBy(*PAIR_KEYS).agg(F.abs(F.sum("departure")).alias("gap"))
            )
            <= max_gap
        )

    result_schema = "user_id long, movie_id long, departure double"
    tile_schema = f"{result_schema}, neighbour_id long, similarity double"
    search_kernel = partial(_top_k_similar_raters, k)
    merge_kernel = partial(_predict_centred_ratings, k)
    max_batch_rows = Limits.of(profiles.spark).wave_rows
    compare = _two_stage_search(
        search_kernel,
        tile_schema,
        merge_kernel,
        result_schema,
        queries,
        k,
        max_batch_rows,
    )
    validation_sample = build_query_users(
        queries.rows.orderBy(xxhash64(*PAIR_KEYS)).limit(TRIAL_SIZE)
    )
    search = NeighbourSearch(
        raters,
        zip_with("movies", "departures", _preference_feature),
        compare,
        block_size,
    )
    with short_lived_shuffles(profiles.spark):
        layout = search.lay_out(validation_sample, is_within_tolerance)
    n_batches = count_partitions(queries.n_rows * k * layout.n_visits, max_batch_rows)

    def predict_batch(batch: DataFrame) -> DataFrame:
        candidates = (
            raters if n_batches == 1 else _filter_to_raters(batch, raters, profiles)
        )
        return search.meet(
            SizedFrame.store(build_query_users(batch)), candidates, layout
        )

    centred_predictions = _process_in_batches(predict_batch, queries, n_batches)
    known_user_pairs = lookup_join(
        pairs.rows,
        users.rows.select("user_id", "mean"),
        "user_id",
        "inner",
        users.n_rows,
    )
    predicted = clip(col("mean") + null_to_zero("departure")).alias("predicted_rating")
    return known_user_pairs.join(centred_predictions, PAIR_KEYS, "left").select(
        *pairs.rows.columns, predicted
    )


def _process_in_batches(
    process_batch: Callable[[DataFrame], DataFrame], queries: SizedFrame, n_batches: int
) -> DataFrame:
    """Process all pairs in equally sized batches, keeping a movie's pairs in the same batch where possible."""
    if n_batches == 1:
        return process_batch(queries.rows)
    spark = queries.spark
    batch_size = count_partitions(queries.n_rows, n_batches)
    numbered = store(
        with_global_row_number(queries.rows, ["movie_id", "user_id"], "number")
    )
    paths = {
        start: scratch_path(spark, "wave")
        for start in range(0, queries.n_rows, batch_size)
    }
    for start, path in paths.items():
        with short_lived_scratch(spark), short_lived_shuffles(spark):
            batch = numbered.where(
                col("number").between(start, start + batch_size - 1)
            ).drop("number")
            schema = store(process_batch(batch), path).schema
    return spark.read.schema(schema).parquet(*paths.values())


def _filter_to_raters(
    pairs: DataFrame, users: SizedFrame, profiles: Profiles
) -> SizedFrame:
    """Return the users who rated at least one movie in ``pairs``."""
    matching_ratings = lookup_join(
        profiles.rows,
        pairs.select("movie_id").distinct(),
        "movie_id",
        "left_semi",
        profiles.n_movies,
    )
    return SizedFrame.store(users.rows.join(matching_ratings, "user_id", "left_semi"))


def _mean_centre_users(profiles: Profiles) -> DataFrame:
    """Return each user's ``mean``, rated ``movies``, mean-centred ratings (``departures``) and their L2 ``norm``."""
    rating = mean_rating()
    users = profiles.rows.groupBy("user_id").agg(
        avg(rating).alias("mean"),
        sqrt(var_pop(rating) * count("*")).alias("norm"),
        sort_array(collect_list(struct("movie_id", rating.alias("rating")))).alias(
            "rated"
        ),
    )
    centred_ratings = transform("rated.rating", lambda value: value - col("mean"))
    return users.withColumns(
        {"movies": col("rated.movie_id"), "departures": centred_ratings}
    ).drop("rated")


def _preference_feature(movie: Column, departure: Column) -> Column:
    """Encode a like or dislike of a movie as a hashed feature, weighted by its contribution to the cosine."""
    return struct(
        xxhash64(movie, departure > 0).alias("trait"),
        (departure * departure).alias("weight"),
    )


def _two_stage_search(
    search_kernel: Kernel,
    tile_schema: str,
    merge_kernel: Kernel,
    result_schema: str,
    queries: SizedFrame,
    k: int,
    max_matches: int | None = None,
) -> Compare:
    """Build a comparison that finds ``k`` neighbours per query in each tile, then merges the results by user.

    If the queries are batched, ``max_matches`` is an upper bound on the neighbours found per batch.
    """

    def compare(
        seekers: DataFrame, candidates: DataFrame, n_tiles: int, n_visits: int
    ) -> DataFrame:
        matches = run_tiles(
            search_kernel,
            tile_schema,
            [seekers, candidates],
            n_tiles,
            pack_by="user_id",
        )
        # Keep shards small: the merge groups and sorts a whole shard at once, and more shards add no replication.
        shard_rows = min(BATCH, Limits.of(queries.spark).tile_cells)
        n_matches = queries.n_rows * k * n_visits
        n_shards = choose_tile_count(
            queries.spark, min(n_matches, max_matches or n_matches) / shard_rows
        )
        return run_tiles(
            merge_kernel,
            result_schema,
            [matches.withColumn("tile", hash_partition_id(n_shards, "user_id"))],
            n_shards,
        )

    return compare


def _mean_upper_bound(sample: DataFrame) -> float:
    """Estimate an upper confidence bound on the population mean of ``gap`` from a sample."""
    margin = TRIAL_MARGIN * try_divide(stddev("gap"), sqrt(count("*")))
    return sample.agg(null_to_zero(avg("gap")) + null_to_zero(margin)).first()[0]


def _entries(users: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array column into parent row indices and values."""
    lists = users[column].combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def _products(
    seekers: pa.Table, candidates: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield query-candidate cosine similarities in batches, or common movie counts if ``departures`` is absent."""

    def to_sparse_entries(users: pa.Table) -> tuple[np.ndarray, np.ndarray, Arrays]:
        user_indices, movies = _entries(users, "movies")
        if "departures" not in users.column_names:
            return user_indices, movies, {"value": np.ones(len(user_indices))}
        return (
            user_indices,
            movies,
            {
                "value": _entries(users, "departures")[1]
                / users["norm"].to_numpy()[user_indices]
            },
        )

    user_indices, movies, values = to_sparse_entries(candidates)
    products = multiply(
        Sparse(*to_sparse_entries(seekers)),
        Sparse(movies, user_indices, values),
        {"sum": [(1.0, "value", "value")]},
    )
    return ((rows, sums["sum"]) for rows, sums in products)


def _top_k_by_jaccard(
    k: int, seekers: pa.Table, candidates: pa.Table
) -> Iterator[Arrays]:
    candidates = candidates.sort_by("user_id")
    user_ids, candidate_ids = (
        users["user_id"].to_numpy() for users in (seekers, candidates)
    )
    user_lengths, candidate_lengths = (
        np.bincount(_entries(users, "movies")[0]) for users in (seekers, candidates)
    )
    for batch, overlap in _products(seekers, candidates):
        similarity = overlap / (user_lengths[batch, None] + candidate_lengths - overlap)
        rows, columns = top_k_per_row(
            np.where(
                (overlap > 0) & (user_ids[batch, None] != candidate_ids),
                similarity,
                -np.inf,
            ),
            k,
        )
        yield {
            "user_id": user_ids[batch][rows],
            "neighbour_id": candidate_ids[columns],
            "similarity": similarity[rows, columns],
        }


def _top_k_similar_raters(
    k: int, seekers: pa.Table, candidates: pa.Table
) -> Iterator[Arrays]:
    """For each query pair, yield the ``k`` most similar candidates who rated the movie and their mean-centred ratings."""
    candidates = candidates.sort_by("user_id")
    user_ids, candidate_ids = (
        users["user_id"].to_numpy() for users in (seekers, candidates)
    )
    raters = Sparse(
        *_entries(candidates, "movies")[::-1],
        {"departure": _entries(candidates, "departures")[1]},
    )
    user_indices, query_movie_ids = _entries(seekers, "asked")
    movie_indices = find_indices(raters.row_ids, query_movie_ids)
    user_indices = user_indices[movie_indices >= 0]
    movie_indices = movie_indices[movie_indices >= 0]
    for batch, products in _products(seekers, candidates):
        cosines = np.where(
            user_ids[batch, None] != candidate_ids, products.round(DECIMALS), 0
        )
        start, stop = user_indices.searchsorted([batch.start, batch.stop])
        for queries, entries in raters.entry_batches(movie_indices[start:stop]):
            similarity = cosines[
                user_indices[start + queries] - batch.start, raters.columns[entries]
            ]
            top_k = _top_k_positive_indices(queries, similarity, k)
            queries = start + queries[top_k]
            entries = entries[top_k]
            yield {
                "user_id": user_ids[user_indices[queries]],
                "movie_id": raters.row_ids[movie_indices[queries]],
                "departure": raters.values["departure"][entries],
                "neighbour_id": candidate_ids[raters.columns[entries]],
                "similarity": similarity[top_k],
            }


def _top_k_positive_indices(
    groups: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` highest positive scores per group, breaking ties by lowest index.

    ``groups`` must be sorted in ascending order, and scores must not exceed 1.
    """
    positive = np.flatnonzero(scores > 0)
    scale = 10**DECIMALS
    sort_keys = groups[positive] * 2 * scale - np.rint(scores[positive] * scale).astype(
        np.int64
    )
    return positive[
        np.argsort(sort_keys, kind="stable")[position_in_group(groups[positive]) < k]
    ]


def _top_k_distinct_neighbours(
    found: pa.Table, query_keys: list[str], k: int
) -> Arrays:
    """Deduplicate each query's neighbours and return the top ``k`` with their ``rank``."""
    keys = [*query_keys, "neighbour_id"]
    aggregations = [
        (name, "max")
        for name in ("similarity", "departure")
        if name in found.column_names
    ]
    distinct = found.group_by(keys, use_threads=False).aggregate(aggregations)
    distinct = distinct.rename_columns(
        {f"{name}_max": name for name, _ in aggregations}
    )
    sort_order = [
        *((name, "ascending") for name in query_keys),
        ("similarity", "descending"),
        ("neighbour_id", "ascending"),
    ]
    rows = to_arrays(distinct.sort_by(sort_order))
    is_group_start = np.any(
        [rows[name][1:] != rows[name][:-1] for name in query_keys], axis=0
    )
    rows["rank"] = (
        position_in_group(np.cumulative_sum(is_group_start, include_initial=True)) + 1
    )
    return {name: column[rows["rank"] <= k] for name, column in rows.items()}


def _rank(k: int, found: pa.Table) -> Iterator[Arrays]:
    yield _top_k_distinct_neighbours(unpack(found), ["user_id"], k)


def _predict_centred_ratings(k: int, found: pa.Table) -> Iterator[Arrays]:
    neighbours = _top_k_distinct_neighbours(unpack(found), PAIR_KEYS, k)
    group_starts = np.flatnonzero(neighbours["rank"] == 1)
    weights = neighbours["similarity"]
    weighted_mean = np.add.reduceat(
        weights * neighbours["departure"], group_starts
    ) / np.add.reduceat(weights, group_starts)
    yield {name: neighbours[name][group_starts] for name in PAIR_KEYS} | {
        "departure": weighted_mean
    }
