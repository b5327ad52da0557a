"""Resolve "not modified" revisit records in a web archive to their original responses.

When a crawler receives "304 Not Modified", it stores no payload. The content is in the latest earlier
full response for the same URL, provided that both refer to the same version. As in HTTP caching
(RFC 9111), validators determine whether they match, and the newer response then updates some headers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    lower,
    map_filter,
    map_zip_with,
    md5,
    monotonically_increasing_id,
    split,
    struct,
    unhex,
    when,
)

from stardelta.llm.crawl.as_of import as_of_join
from stardelta.llm.crawl.urls import with_canonical_url
from stardelta.operators.relational import lookup_join
from stardelta.sources.scratch import store

# Headers that a 304 response may update. Excludes hop-by-hop headers and those describing the stored payload.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
RESOLVED = "resolved"


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit or 304 response in the output of ``read_warc``.

    Each row has its ``record_id, url, canonical_url, fetched_at``, the ``original_id`` and ``original_fetched_at``
    of the latest strictly earlier, non-truncated 200 response, and an ``outcome``:

    - 'unplaced' if it has no HTTP(S) URL or no timestamp, and 'no_original' if there is no such response;
    - 'mismatch' if it refers to another record, or if the ETags (falling back to Last-Modified) differ;
    - 'unverified' if it has validators but the original has none of the same kind, and nothing else links them;
    - 'resolved' otherwise. Only resolved rows have the original's ``payload`` and the merged ``headers``.

    Timestamp ties between responses are broken by the highest record id. Duplicate revisits each produce
    a row, while duplicate responses cause no join fan-out. Null headers are treated as empty.
    """
    captures = _store_captures(records)
    has_join_keys = col("canonical_url").isNotNull() & col("fetched_at").isNotNull()
    timeline = captures.where(has_join_keys).select(
        unhex(md5("canonical_url")).alias("key"),
        col("fetched_at").alias("time"),
        col("is_full").alias("is_answer"),
        when(col("is_full"), col("record_id")).alias("precedence"),
        "row",
    )
    revisits = (
        captures.where(~col("is_full"))
        .drop("payload")
        .join(as_of_join(timeline), "row", "left")
    )
    original = struct("record_id", "fetched_at", "headers", "payload").alias("original")
    originals = captures.where("is_full").select(
        col("row").alias("answer_row"), original
    )

    classified = lookup_join(revisits, originals, "answer_row").withColumn(
        "outcome", _resolution_outcome(has_join_keys)
    )
    is_resolved = col("outcome") == RESOLVED
    return classified.select(
        "record_id",
        "url",
        "canonical_url",
        "fetched_at",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.fetched_at").alias("original_fetched_at"),
        when(is_resolved, _merge_headers(permitted_headers)).alias("headers"),
        when(is_resolved, col("original.payload")).alias("payload"),
    )


def _store_captures(records: DataFrame) -> DataFrame:
    """Materialise full responses and revisits with row ids, so parsing runs once and the as-of join prunes columns."""
    is_response = col("record_type") == "response"
    status = col("status")
    is_full = (
        is_response
        & (status == 200)
        & col("truncated").isNull()
        & col("payload").isNotNull()
    )
    is_revisit = (col("record_type") == "revisit") & col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    captures = records.where(
        is_full | is_revisit | (is_response & (status == 304))
    ).select(
        "record_id",
        "url",
        "fetched_at",
        "refers_to",
        coalesce("headers", create_map()).alias("headers"),
        "payload",
        is_full.eqNullSafe(True).alias("is_full"),
        monotonically_increasing_id().alias("row"),
    )
    return store(with_canonical_url(captures), compression="zstd")


def _resolution_outcome(has_join_keys: Column) -> Column:
    """Build the ``outcome`` column. Each comparison is null when either side lacks the value."""
    revisit_headers = col("headers")
    original_headers = col("original.headers")
    same_record = col("refers_to") == col("original.record_id")
    # A strong ETag matches only the same strong ETag; a weak ETag matches either form.
    same_etag = (revisit_headers["etag"] == original_headers["etag"]) | (
        revisit_headers["etag"] == concat(lit("W/"), original_headers["etag"])
    )
    same_version = coalesce(
        same_etag, revisit_headers["last-modified"] == original_headers["last-modified"]
    )
    has_validators = coalesce(
        revisit_headers["etag"], revisit_headers["last-modified"]
    ).isNotNull()
    return (
        when(~has_join_keys, "unplaced")
        .when(col("original").isNull(), "no_original")
        .when(~same_record | ~same_version, "mismatch")
        .when(same_record | same_version | ~has_validators, RESOLVED)
        .otherwise("unverified")
    )


def _merge_headers(permitted_headers: Sequence[str]) -> Column:
    """Merge permitted revisit headers into the original's, skipping hop-by-hop headers listed in "Connection"."""
    hop_by_hop = split(
        lower(coalesce(col("headers")["connection"], lit(""))), r"\s*,\s*"
    )
    permitted_names = [name.lower() for name in permitted_headers]
    updates = map_filter(
        "headers",
        lambda name, _: name.isin(permitted_names) & ~array_contains(hop_by_hop, name),
    )
    return map_zip_with(
        "original.headers", updates, lambda _, old, new: coalesce(new, old)
    )
