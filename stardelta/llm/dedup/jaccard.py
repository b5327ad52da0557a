"""Exact Jaccard self-join on word shingles using vertical partitioning (based on Rong et al., 2017).

Shingles follow a global ordering that is range-partitioned into fragments, which splits each document's
set into segments. The overlap of two sets is computed per fragment and summed per pair, so no task
needs both sets in full. Candidate pairs come from filters that have no false negatives.

Identical sets are deduplicated before the join. Clustering first verifies a spanning forest of likely
matches, then any remaining pairs that could merge two components. This avoids enumerating all pairs
in a large cluster of near-duplicates.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    size,
    struct,
    to_json,
    xxhash64,
)

from stardelta.llm.dedup.candidates import Neighbourhoods
from stardelta.llm.dedup.components import find_connected_components, relabel
from stardelta.llm.dedup.outlines import (
    SET_KEYS,
    SIGNATURE_SCHEMA,
    compute_set_signatures,
)
from stardelta.llm.dedup.shingles import ShingleOrder
from stardelta.llm.support.arrays import run_starts, ragged_indices, to_list_array
from stardelta.llm.support.kernels import map_texts, encode_utf8
from stardelta.llm.support.rows import broadcast_or_skew_join, materialise_with_row_ids
from stardelta.operators.relational import lookup_join, top_per_group
from stardelta.operators.sized import SizedFrame
from stardelta.sources.scratch import store, store_with_metrics

PAIR_KEYS = ["a", "b"]
# Keys for joining back to the input, since the texts are not materialised.
DOC_KEYS = ["id_hash", "text_hash"]


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Documents match if their ``shingle_words``-gram sets have Jaccard similarity >= ``threshold``.

    The remaining settings only affect how work is partitioned, not the result.

    Attributes:
        n_fragments: number of fragments the global shingle ordering is split into.
        cell_bits: log2 of the number of hash buckets used to count shingle frequencies; at least 8.
        block_rows: number of sets per side of a bitmap filter tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_fragments: int = 8
    cell_bits: int = 22
    block_rows: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Shingles need words, and the threshold must be above 0 and at most 1: {self}"
            )


class ShingleJoin:
    """Similarity self-join of ``doc_id, text`` rows. The input is read several times and must not change between reads.

    Each row is a document, even if its id is null or duplicated. A text shorter than the shingle width
    forms a single shingle. A text that is null or has no words has an empty set and matches nothing.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self._docs = docs
        self._threshold = threshold = Fraction(settings.threshold).limit_denominator(
            10**6
        )
        self._order = order = ShingleOrder.of(
            docs, settings.shingle_words, settings.cell_bits, settings.n_fragments
        )

        signature = map_texts(
            lambda texts: compute_set_signatures(*order.sets(texts), threshold),
            SIGNATURE_SCHEMA,
            "text",
        )
        signatures = docs.select(
            "doc_id", *_doc_key_columns(), signature.alias("outline")
        )
        self._rows = materialise_with_row_ids(
            signatures.select("doc_id", *DOC_KEYS, "outline.*")
        )
        non_empty = self._rows.rows.where(col("n_shingles") > 0).select(
            *SET_KEYS, *DOC_KEYS, "bitmap", "row"
        )
        self._sets = SizedFrame.store(
            top_per_group(non_empty, SET_KEYS, ["row"], 1).withColumnRenamed(
                "row", "set_id"
            )
        )
        self._near = Neighbourhoods.of(
            self._rows.rows, self._sets, float(threshold), settings.block_rows
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id, n_shingles, set_id`` for each row. Identical sets share an id; empty sets get null."""
        return self._with_sets().select("doc_id", "n_shingles", "set_id")

    def links(self) -> DataFrame:
        """Return ``a, b, similarity`` for each matching pair of distinct sets, using set ids from ``membership``."""
        singletons = self._near.members.select(
            "hub", "set_id", col("set_id").alias("component")
        )
        return self._verify(SizedFrame.store(self._near.pairs_across(singletons))).rows

    def groups(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` per row. A component's id is its smallest ``doc_id``, if any."""
        rows = self._with_components()
        component_ids = rows.with_rows(
            rows.rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        return broadcast_or_skew_join(rows.rows, component_ids, "component").select(
            "doc_id", "n_shingles", "component_id"
        )

    def one_of_each_group(self) -> DataFrame:
        """Deduplicate the input, keeping the full row with the smallest id (nulls last) in each component."""
        rows = self._with_components()
        sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", *DOC_KEYS)
        groups = rows.rows.groupBy("component").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
        duplicates = broadcast_or_skew_join(
            rows.rows, rows.with_rows(groups.where(col("n_rows") > 1)), "component"
        )
        survivor_counts = duplicates.groupBy(*DOC_KEYS).agg(
            count_if(sort_key == col("first")).alias("n_first")
        )
        metrics = {"n_rows": count("*"), "n_tied": count_if(col("n_first") > 1)}
        duplicate_keys, metrics = store_with_metrics(
            survivor_counts.where(col("n_first") != 1), **metrics
        )

        docs = self._docs.select(struct("*").alias("document"), *_doc_key_columns())
        deduped = lookup_join(
            docs, duplicate_keys, DOC_KEYS, "left_anti", metrics["n_rows"]
        )
        if metrics["n_tied"]:
            tied = lookup_join(
                docs,
                duplicate_keys.where(col("n_first") > 1),
                DOC_KEYS,
                "left_semi",
                metrics["n_tied"],
            )
            deduped = deduped.unionByName(
                top_per_group(tied, DOC_KEYS, [to_json("document")], 1).drop("rank")
            )
        return deduped.select("document.*")

    def _with_sets(self) -> DataFrame:
        return lookup_join(
            self._rows.rows, self._sets.rows.select(*SET_KEYS, "set_id"), SET_KEYS
        )

    def _with_components(self) -> SizedFrame:
        node = coalesce("set_id", "row").alias("component")
        rows = self._with_sets().select("doc_id", "n_shingles", *DOC_KEYS, node)
        return SizedFrame.store(relabel(rows, "component", self._components()))

    def _components(self) -> SizedFrame:
        """Find the connected components of matching sets, verifying the most likely pairs first.

        Only neighbourhoods that were split into blocks, or where a spanning forest edge failed
        verification, can contain further matches that merge components.
        """
        likely_pairs = SizedFrame.store(self._near.likeliest_pairs())
        edges = self._verify(
            likely_pairs.with_rows(likely_pairs.rows.select(PAIR_KEYS).distinct())
        )
        components = find_connected_components(edges)

        failed_hubs = likely_pairs.rows.join(
            edges.rows.hint("merge"), PAIR_KEYS, "left_anti"
        ).select("hub")
        members = self._near.members
        unresolved_hubs = members.with_rows(
            failed_hubs.union(self._near.crowds().rows.select("hub")).distinct()
        )
        members = relabel(
            broadcast_or_skew_join(members.rows, unresolved_hubs, "hub"),
            "set_id",
            components,
            into="component",
        )
        cross_component_pairs = self._near.pairs_across(SizedFrame.store(members))
        remaining_pairs = SizedFrame.store(
            cross_component_pairs.join(
                likely_pairs.rows.hint("merge"), PAIR_KEYS, "left_anti"
            )
        )
        if not remaining_pairs.n_rows:
            return components
        return find_connected_components(
            SizedFrame.store(edges.rows.union(self._verify(remaining_pairs).rows))
        )

    def _verify(self, pairs: SizedFrame) -> SizedFrame:
        """Return the candidate pairs that meet the threshold. Overlap is computed per fragment and summed per pair."""
        segments = self._segments(pairs)
        left, right = (
            segments.toDF(side, f"size_{side}", "fragment", f"keys_{side}")
            for side in PAIR_KEYS
        )
        segment_pairs = lookup_join(
            lookup_join(pairs.rows, left, "a", "inner"),
            right,
            ["b", "fragment"],
            "inner",
        )
        partial_overlap = size(array_intersect("keys_a", "keys_b"))
        overlaps = segment_pairs.groupBy(*PAIR_KEYS, "size_a", "size_b").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = col("overlap")
        union = col("size_a") + col("size_b") - col("overlap")
        is_match = (
            self._threshold.denominator * overlap >= self._threshold.numerator * union
        )
        return SizedFrame.store(
            overlaps.where(is_match).select(
                *PAIR_KEYS, (overlap / union).alias("similarity")
            )
        )

    def _segments(self, pairs: SizedFrame) -> DataFrame:
        """Return ``set_id, n_shingles, fragment, keys`` for the sets in ``pairs``, recomputed from the source texts."""
        set_ids = pairs.rows.select(
            explode(array(*PAIR_KEYS)).alias("set_id")
        ).distinct()
        sets = self._sets.rows.select("set_id", "n_shingles", *DOC_KEYS)
        candidate_sets = SizedFrame.store(
            lookup_join(sets, set_ids, "set_id", "left_semi", 2 * pairs.n_rows)
        )
        texts = broadcast_or_skew_join(
            self._docs.select(*_doc_key_columns(), encode_utf8("text").alias("text")),
            candidate_sets,
            DOC_KEYS,
        )
        texts = top_per_group(texts, ["set_id"], ["text_hash"], 1)
        segments = map_texts(
            partial(_split_into_segments, self._order),
            "array<struct<fragment: long, keys: array<long>>>",
            "text",
        )
        return store(texts.select("set_id", "n_shingles", inline(segments)))


def _doc_key_columns() -> tuple[Column, Column]:
    return xxhash64("doc_id").alias("id_hash"), xxhash64(encode_utf8("text")).alias(
        "text_hash"
    )


def _split_into_segments(order: ShingleOrder, texts: list[bytes]) -> pa.Array:
    keys, offsets = order.sets(texts)
    fragments = order.fragments(keys)
    starts = np.flatnonzero(run_starts(fragments, ragged_indices(np.diff(offsets))[0]))
    fields = [
        fragments[starts],
        to_list_array(keys.view(np.int64), np.append(starts, len(keys))),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["fragment", "keys"]),
        np.searchsorted(starts, offsets),
    )
