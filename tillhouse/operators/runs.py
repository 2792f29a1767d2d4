"""Collapse each key's ordered rows into runs of unchanged values, valid from ``start_at`` until ``end_at``."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from tillhouse.functions.columns import ColumnOrName
from tillhouse.operators.ranking import KEY_HASH, latest_per_key, with_key_hash

START = "start_at"
END = "end_at"


def changed_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[ColumnOrName],
    carried: Sequence[str] = (),
    ends_run: Column | None = None,
) -> DataFrame:
    """Keep each key's first row and every row whose ``tracked`` columns differ from the previous row.

    The comparison is null-safe. Each output row represents a run of consecutive unchanged rows and takes its
    ``carried`` columns from the last row of that run. A row matching ``ends_run`` always ends its run.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    state = struct(*tracked)
    continues_run = (
        lag(state if ends_run is None else when(~ends_run, state))
        .over(window)
        .eqNullSafe(state)
    )
    if not carried:
        return (
            df.withColumn("_continues", continues_run)
            .filter("NOT _continues")
            .drop("_continues")
        )

    values = struct(*carried)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    temp_columns = {
        "_continues": continues_run,
        "_before": lag(values).over(window),
        "_final": last(values).over(full_window),
    }
    # A run ends on the row before the next run starts, or on the key's final row if there is no next run.
    return (
        df.withColumns(temp_columns)
        .filter("NOT _continues")
        .withColumn("_last", coalesce(lead("_before").over(window), "_final"))
        .withColumns({name: col("_last")[name] for name in carried})
        .drop(*temp_columns, "_last")
    )


def close_intervals(
    versions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Close each open version at the start of the key's next version. The last version stays open."""
    next_start = lead(START).over(Window.partitionBy(*keys).orderBy(*order_by))
    return versions.withColumn(
        END, coalesce(END, next_start) if END in versions.columns else next_start
    )


@dataclass(frozen=True)
class RunDetector:
    """Detects runs of unchanged values, with three equivalent query plans for increasing levels of key skew.

    A run takes its start (the first ``order`` column) and its ``columns`` from its first row. If ``tie_break`` is
    set, rows with the same key and ``order`` values are deduplicated, keeping the greatest by ``tie_break``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    tracked: Sequence[ColumnOrName]
    columns: Sequence[str]
    carried: Sequence[str] = ()
    tie_break: Sequence[str] = ()

    def of_short_keys(self, df: DataFrame) -> DataFrame:
        """Detect runs with one shuffle and one sort. All rows for a key are processed by a single task."""
        df = with_key_hash(df, self.keys)
        partition_keys = [KEY_HASH, *self.keys]
        if self.tie_break:
            sort_key = struct(*self.order)
            next_sort_key = lead(sort_key).over(
                Window.partitionBy(*partition_keys).orderBy(
                    *self.order, *self.tie_break
                )
            )
            df = df.withColumn("_beaten", next_sort_key.eqNullSafe(sort_key)).filter(
                "NOT _beaten"
            )
        return self._result(self._collapse(df, partition_keys, self.order))

    def of_tied_keys(self, df: DataFrame) -> DataFrame:
        """Detect runs for keys that are small once deduplicated. Adds a shuffle, but most ties are removed map-side."""
        return replace(self, tie_break=()).of_short_keys(self._without_ties(df))

    def of_long_keys(self, df: DataFrame, stretch_rows: int) -> DataFrame:
        """Detect runs for keys with any number of rows, including hot keys.

        The sorted rows are split into chunks of up to ``stretch_rows`` rows, and runs are detected per chunk. Only a
        chunk's first and last run can cross a chunk boundary, so only those are merged with runs from the key's
        other chunks. Interior runs are already final and stay distributed.
        """
        other_columns = [
            name for name in df.columns if name not in (*self.keys, *self.order)
        ]
        chunked = (
            self._without_ties(df)
            .orderBy(
                *self.keys, *self.order, *([] if self.tie_break else other_columns)
            )
            .withColumn("_place", monotonically_increasing_id())
            .withColumn("_stretch", expr(f"_place div {stretch_rows}"))
        )
        chunk_keys = ["_stretch", *self.keys]
        has_end = isnotnull(END)
        is_interior = (
            row_number().over(Window.partitionBy(*chunk_keys).orderBy("_place")) > 1
        ) & has_end
        chunk_runs = self._collapse(chunked, chunk_keys, ["_place"]).withColumn(
            "_inside", when(is_interior, col("_stretch"))
        )

        merge_keys = ["_inside", *self.keys]
        merged = changed_rows(
            chunk_runs,
            merge_keys,
            ["_place"],
            self.tracked,
            [*self.carried, END],
            ends_run=has_end,
        )
        return self._result(close_intervals(merged, merge_keys, ["_place"]))

    def _without_ties(self, df: DataFrame) -> DataFrame:
        return (
            latest_per_key(df, [*self.keys, *self.order], self.tie_break)
            if self.tie_break
            else df.distinct()
        )

    def _collapse(
        self, df: DataFrame, partition_keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        run_starts = changed_rows(
            df, partition_keys, order_by, self.tracked, self.carried
        )
        return close_intervals(
            run_starts.withColumn(START, col(self.order[0])), partition_keys, order_by
        )

    def _result(self, runs: DataFrame) -> DataFrame:
        return runs.select(*self.keys, *self.columns, START, END)
