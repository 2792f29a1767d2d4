"""Incrementally maintained aggregates that handle fact updates by reading only the changed facts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.flows import SIGN_COLUMN


@dataclass(frozen=True)
class Rollup:
    """An aggregate whose ``measures`` are derived from additive subtotals that support retraction.

    The subtotals are ``row_count`` plus, for each ``summed`` column, its sum (as ``<name>``) and ``<name>_count``.
    """

    by: Sequence[str]
    summed: Sequence[str]
    measures: Callable[[], Sequence[Column]]

    def build(self, facts: DataFrame) -> DataFrame:
        """Compute the full aggregate from the given facts."""
        return (
            facts.groupBy(*self.by)
            .agg(*self._subtotals())
            .select(*self.by, *self.measures())
        )

    def adjust(self, subtotals: StoredTable, deltas: DataFrame, version: int) -> None:
        """Update the stored subtotals by adding a batch's inserted facts and retracting those it replaces.

        A replaced fact is retracted from its group regardless of the group's age, and empty groups are dropped.
        """
        delta_totals = deltas.groupBy(SIGN_COLUMN, *self.by).agg(*self._subtotals())
        subtotal_columns = delta_totals.drop(SIGN_COLUMN, *self.by).columns
        partial_totals = delta_totals.withColumns(
            {
                name: when(col(SIGN_COLUMN) > 0, col(name)).otherwise(-col(name))
                for name in subtotal_columns
            }
        )
        if subtotals.exists:
            partial_totals = partial_totals.drop(SIGN_COLUMN).unionByName(
                subtotals.read()
            )
        totals = partial_totals.groupBy(*self.by).agg(
            *(F.sum(name).alias(name) for name in subtotal_columns)
        )
        subtotals.replace(totals.filter("row_count > 0"), version)

    def finish(self, subtotals: DataFrame) -> DataFrame:
        """Compute the final aggregate from the subtotals. A sum with no non-null values is null, as in a full build."""
        sums = {name: when(col(f"{name}_count") > 0, col(name)) for name in self.summed}
        return subtotals.withColumns(sums).select(*self.by, *self.measures())

    def _subtotals(self) -> list[Column]:
        sums = [F.sum(name).alias(name) for name in self.summed]
        return [
            count("*").alias("row_count"),
            *sums,
            *(count(name).alias(f"{name}_count") for name in self.summed),
        ]
