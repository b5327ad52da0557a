"""Rating scale constants and related column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, when

# Bounds of the rating scale, and the minimum rating for a movie to count as liked.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 3.5

# Key columns of a rating, and of a cell in a movie-by-movie matrix.
PAIR_KEYS = ["user_id", "movie_id"]
CELL_KEYS = ["movie_i", "movie_j"]


def has_ids() -> Column:
    """Return true where both ``user_id`` and ``movie_id`` are non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_rating_in_range() -> Column:
    """Return true where ``rating`` is within the scale. NaN fails because Spark orders it above all numbers."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def is_valid_rating() -> Column:
    """Return true for rows that are valid for training: both ids are present and the rating is in range."""
    return has_ids() & is_rating_in_range()


def clip(value: Column, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Clip a value to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_to_half_star(value: Column) -> Column:
    """Round to the nearest multiple of 0.5, with ties rounding up."""
    return floor(value * 2 + 0.5) / 2.0


def damped_mean(total: Column, count: Column, prior: Column, damping: float) -> Column:
    """Compute a mean shrunk towards ``prior`` by adding ``damping`` pseudo-observations of that value."""
    return (total + prior * damping) / (count + damping)
