"""DataFrames with size statistics, used to plan broadcasts and task sizes.

Experiments train several models in one pass. Their tables carry a zero-based ``scenario``
column, and training and pair scoring process each scenario independently.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest

from stardelta.operators.relational import replicate_rows
from stardelta.sources.scratch import store_with_metrics


@dataclass(frozen=True, kw_only=True)
class SizedFrame:
    """A DataFrame with an upper bound on its row count (per scenario), used to plan task sizes."""

    rows: DataFrame
    n_rows: int
    n_scenarios: int = 1

    @classmethod
    def store(
        cls, df: DataFrame, n_scenarios: int = 1, path: str | None = None
    ) -> Self:
        """Materialise the DataFrame and collect its size statistics in the same pass."""
        stored_df, sizes = store_with_metrics(df, path, **cls._measures(n_scenarios))
        return cls(rows=stored_df, n_scenarios=n_scenarios, **sizes)

    @classmethod
    def _measures(cls, n_scenarios: int) -> dict[str, Column]:
        if n_scenarios == 1:
            return {"n_rows": count("*")}
        return {
            "n_rows": greatest(
                *(count_if(col("scenario") == index) for index in range(n_scenarios))
            )
        }

    @property
    def spark(self) -> SparkSession:
        """The DataFrame's Spark session."""
        return self.rows.sparkSession

    @property
    def by(self) -> list[str]:
        """The scenario grouping columns; empty outside experiments."""
        return scenario_columns(self.rows)

    @property
    def sizes(self) -> dict[str, int]:
        """The size statistics to save alongside the stored data."""
        return {name: value for name, value in vars(self).items() if name != "rows"}

    def with_rows(self, df: DataFrame) -> Self:
        """Return a copy that wraps ``df``, which must satisfy the same size bounds."""
        return replace(self, rows=df)

    def where(self, condition: Column) -> Self:
        """Filter the rows by a condition."""
        return self.with_rows(self.rows.where(condition))

    def select(self, *columns: str | Column) -> Self:
        """Select the given columns, keeping ``scenario`` if present."""
        return self.with_rows(self.rows.select(*self.by, *columns))

    def in_scenarios(self, n_scenarios: int) -> Self:
        """Replicate the rows once per scenario."""
        return replace(
            self,
            rows=replicate_rows(self.rows, "scenario", n_scenarios),
            n_scenarios=n_scenarios,
        )


def scenario_columns(df: DataFrame) -> list[str]:
    """Return ``["scenario"]`` if the DataFrame belongs to an experiment, otherwise an empty list."""
    return ["scenario"] if "scenario" in df.columns else []
