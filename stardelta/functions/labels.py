"""Expressions that derive report grouping labels from raw attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    lower,
    split,
    transform,
    trim,
    unix_seconds,
    upper,
    when,
)

UNKNOWN = "unknown"
GENDERS = ("F", "M", "X")
SECONDS_PER_DAY = 86_400


def parse_genres(genres: Column) -> Column:
    """Split a pipe-delimited string into distinct, trimmed, lowercase genres. Null yields an empty array."""
    names = transform(
        split(coalesce(genres, lit("")), r"\|"), lambda name: lower(trim(name))
    )
    return array_distinct(array_remove(names, ""))


def normalise_gender(gender: Column) -> Column:
    """Trim and uppercase the gender, mapping values outside ``GENDERS`` to 'unknown'."""
    cleaned = upper(trim(gender))
    return when(cleaned.isin(*GENDERS), cleaned).otherwise(UNKNOWN)


def age_group(age: Column) -> Column:
    """Bucket an age by decade, '10s' to '90s'. Null and out-of-range ages map to 'unknown'."""
    decade = (age - age % 10).cast("string")
    return when(age.between(10, 99), concat(decade, lit("s"))).otherwise(UNKNOWN)


def activity_bucket(count: Column) -> Column:
    """Round a count down to a power of 4 (0 stays 0). Uses bit length to avoid log rounding errors at exact powers."""
    highest_bit = length(F.bin(count)) - 1
    power = call_function(
        "shiftleft", lit(1).cast("long"), highest_bit - highest_bit % 2
    )
    return when(count > 0, power).otherwise(0)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
