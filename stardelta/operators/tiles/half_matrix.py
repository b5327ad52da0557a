"""Movie-by-movie matrices that store only the upper triangle and derive the lower one by symmetry."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from stardelta.functions.ratings import CELL_KEYS
from stardelta.operators.relational import lookup_join
from stardelta.operators.sized import SizedFrame
from stardelta.operators.tiles.grid import assign_stripes
from stardelta.operators.tiles.kernels import to_arrays
from stardelta.operators.tiles.packing import (
    pack_batches,
    packed_schema,
    explode_packed,
    iter_and_release_memory,
)
from stardelta.sources.partitioning import BY_TARGET


def mirror_cells(cells: DataFrame, signed: Collection[str] = ()) -> DataFrame:
    """Emit each cell and its transpose in one pass, negating the ``signed`` columns in the transpose."""
    swapped = {"movie_i": col("movie_j"), "movie_j": col("movie_i")} | {
        name: 0.0 - col(name) for name in signed
    }
    transposed = struct(
        *(swapped.get(name, col(name)).alias(name) for name in cells.columns)
    )
    return cells.select(inline(array(struct(*cells.columns), transposed)))


@dataclass(frozen=True)
class HalfMatrix:
    """The upper-triangle ``cells`` (``movie_i < movie_j``), packed or not, and the columns negated in the lower triangle.

    A matrix stored for serving also has ``by_target``: the full matrix, partitioned and sorted by ``movie_i``.
    """

    cells: SizedFrame
    signed: Collection[str] = ()
    by_target: DataFrame | None = None

    @property
    def n_cells(self) -> int:
        """An upper bound on the number of cells in the full matrix."""
        return 2 * self.cells.n_rows

    @property
    def value_fields(self) -> list[str]:
        """The name and type of each value column, as DDL strings."""
        return [
            f"{name} {dtype}"
            for name, dtype in self.half().drop(*self.cells.by, *CELL_KEYS).dtypes
        ]

    def half(self) -> DataFrame:
        """Return one row per cell of the upper triangle (``movie_i < movie_j``)."""
        return explode_packed(self.cells.rows)

    def whole(self) -> DataFrame:
        """Return one row per cell of the full matrix."""
        return mirror_cells(self.half(), self.signed)

    def around(self, movies: SizedFrame) -> Self:
        """Filter in the JVM to the cells that involve any of ``movies`` (which must be distinct), and recount them."""
        targets = movies.rows.toDF("movie_i")
        pruned = BY_TARGET.narrow(
            self.whole() if self.by_target is None else self.by_target, targets
        )
        matched = mirror_cells(
            lookup_join(pruned, targets, "movie_i", "left_semi", movies.n_rows),
            self.signed,
        )
        upper = matched.where(col("movie_i") < col("movie_j")).distinct()
        return replace(
            self, cells=SizedFrame.store(upper, self.cells.n_scenarios), by_target=None
        )

    def in_stripes(self, n_stripes: int) -> DataFrame:
        """Return the cells of the full matrix, packed by the ``stripe`` of their ``movie_i``.

        The lower triangle is generated during packing, so its cells are never materialised as individual rows.
        """
        schema = self.half().withColumn("stripe", col("movie_i")).schema
        column_names = schema.names
        keys = [*self.cells.by, "stripe"]
        signed = self.signed

        def mirror_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                upper = to_arrays(pa.table(batch))
                lower = upper | {
                    "movie_i": upper["movie_j"],
                    "movie_j": upper["movie_i"],
                }
                lower |= {name: -upper[name] for name in signed}
                for cells in (upper, lower):
                    yield pa.record_batch(
                        cells | {"stripe": assign_stripes(cells["movie_i"], n_stripes)}
                    ).select(column_names)

        def mirror_and_pack(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return iter_and_release_memory(pack_batches(mirror_batches(batches), keys))

        return self.cells.rows.mapInArrow(mirror_and_pack, packed_schema(schema, keys))
