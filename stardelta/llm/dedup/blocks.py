"""Partition the pairwise comparisons within a group of any size into bounded-size tiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, xxhash64

from stardelta.operators.relational import replicate_rows


def replicate_to_tiles(
    df: DataFrame, group_cols: Sequence[str], block: Column, n_partner_blocks: Column
) -> DataFrame:
    """Replicate each row to every ``tile`` pairing its block with one of its group's first ``n_partner_blocks`` blocks.

    ``is_left`` and ``is_right`` mark the row's side of the tile. Both are true when a block is paired with itself.
    """
    replicated = replicate_rows(
        df.withColumn("block", block), "partner", n_partner_blocks
    )
    row_block = col("block")
    partner_block = col("partner").cast("int")
    tile_id = xxhash64(
        *group_cols, least(row_block, partner_block), greatest(row_block, partner_block)
    )
    tile_cols = {
        "tile": tile_id,
        "is_left": row_block <= partner_block,
        "is_right": row_block >= partner_block,
    }
    return replicated.withColumns(tile_cols).drop("block", "partner")
