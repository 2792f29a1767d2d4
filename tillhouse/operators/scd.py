"""Slowly changing dimensions (SCD) built from a change feed.

Changes are ordered by sequence, never by arrival, and duplicate changes have no effect. Changes with a null key are
skipped. Comparisons are null-safe, and a newer null overwrites an older value.
A Type 2 version is valid from ``start_at`` up to but not including ``end_at``, which is null while it is open.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, struct
from pyspark.sql.types import DateType, StructType

from tillhouse.functions.columns import all_not_null
from tillhouse.operators.expectations import require_not_null
from tillhouse.operators.ranking import first_per_key, latest_per_key
from tillhouse.operators.runs import END, START, RunDetector
from tillhouse.operators.skew import measure_key_distributions

# Keys with fewer rows than the minimum are never worth splitting; keys above the maximum are always split.
_MIN_HOT_KEY_THRESHOLD = 20_000
_MAX_HOT_KEY_THRESHOLD = 5_000_000
# When hot keys hold more than this share of the rows, the remaining keys do not justify a separate scan.
_HOT_SHARE_THRESHOLD = 0.8


def scd1(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    columns: Sequence[str] | None = None,
    except_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest change per key (SCD Type 1), selecting ``columns`` and dropping ``except_columns``."""
    latest = latest_per_key(changes.filter(all_not_null(keys)), keys, sequence_by)
    return latest.select(*(columns or changes.columns)).drop(*except_columns)


def scd2(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tracked: Sequence[str] | None = None,
    *,
    except_columns: Sequence[str] = (),
    carried: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of unchanged ``tracked`` columns.

    By default, all columns that have no other role and are not in ``except_columns`` are tracked. ``carried``
    columns never open a version and hold their latest value within it. Changes with the same key and sequence are
    deduplicated, keeping the greatest by ``tie_break`` and then by attribute values. A null sequence is an error.

    Deduplication leaves one row per key and sequence value, which keeps every key small when the sequence is a date.
    For other sequence types, hot keys are detected and split.
    """
    if tracked is None:
        untracked = {*keys, sequence_by, *except_columns, *carried, *tie_break}
        tracked = [name for name in changes.columns if name not in untracked]
    attributes = [*tracked, *carried]
    tie_break_order = _unique(*tie_break, *attributes, sequence_by)
    valid_changes = _prepare_changes(changes, keys, sequence_by, tie_break_order)
    detector = RunDetector(
        keys, [sequence_by], tracked, attributes, carried, tie_break_order
    )
    if isinstance(changes.schema[sequence_by].dataType, DateType):
        return detector.of_tied_keys(valid_changes)
    return _detect_runs_with_skew_split(detector, valid_changes)


def change_log(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    state: Column | None = None,
) -> DataFrame:
    """Build a history of every change. Multiple changes at the same timestamp produce zero-length versions.

    The first ``order_by`` column gives the version start, and the others break ties. A row opens a version when its
    ``state`` (by default, the ``columns`` themselves) differs from the previous row.
    """
    valid_changes = _prepare_changes(changes, keys, order_by[0], [*order_by, *columns])
    return _detect_runs_with_skew_split(
        RunDetector(keys, order_by, columns if state is None else [state], columns),
        valid_changes,
    )


def first_seen(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build one open Type 2 version per key from its earliest sequence, for attributes determined by the key."""
    valid_changes = changes.filter(all_not_null(keys)).select(
        *keys, *attributes, col(sequence_by).alias(START)
    )
    bound_type = valid_changes.schema[START].dataType
    if isinstance(bound_type, StructType):
        # min() over structs needs a sort, so reduce the row count first with a hash aggregation on their fields.
        *leading_fields, last_field = [
            valid_changes[START][name].alias(name) for name in bound_type.names
        ]
        pre_aggregated = valid_changes.groupBy(*keys, *attributes, *leading_fields).agg(
            F.min(last_field).alias(bound_type.names[-1])
        )
        candidates = pre_aggregated.select(
            *keys, *attributes, struct(*bound_type.names).alias(START)
        )
    else:
        candidates = valid_changes.groupBy(*keys, *attributes).agg(
            F.min(START).alias(START)
        )
    return first_per_key(candidates, keys, [START, *attributes]).withColumn(
        END, lit(None).cast(bound_type)
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Return the open versions."""
    return history.filter(col(END).isNull())


def current_versions(
    history: DataFrame, keys: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Return only the latest open version per key, even if faulty merges have left several open."""
    return latest_per_key(current_rows(history), keys, [START, surrogate_key])


def as_of(history: DataFrame, point_in_time: object) -> DataFrame:
    """Return the versions valid at ``point_in_time``, which may be a literal or a column."""
    point_in_time = lit(point_in_time)
    return history.filter(
        (col(START) <= point_in_time) & (col(END).isNull() | (col(END) > point_in_time))
    )


def unpack_bounds(history: DataFrame, field: str) -> DataFrame:
    """Add ``valid_from`` and ``valid_to`` by extracting one field, such as the date, from struct-typed bounds."""
    return history.withColumns(
        {"valid_from": col(START)[field], "valid_to": col(END)[field]}
    )


def key_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort the versions by key, oldest first."""
    return history.orderBy(*keys, START, asc_nulls_last(END))


def _unique(*names: str) -> list[str]:
    return list(dict.fromkeys(names))


def _prepare_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    other_columns: Sequence[str],
) -> DataFrame:
    keyed_changes = changes.filter(all_not_null(keys)).select(
        *_unique(*keys, sequence_by, *other_columns)
    )
    return require_not_null(keyed_changes, [sequence_by])


def _detect_runs_with_skew_split(
    detector: RunDetector, changes: DataFrame
) -> DataFrame:
    """Use the chunked plan for keys with more than one core's share of the rows, and the single-shuffle plan otherwise."""
    (distribution,) = measure_key_distributions(changes, detector.keys)
    rows_per_core = (
        distribution.total // changes.sparkSession.sparkContext.defaultParallelism
    )
    num_splits = distribution.pieces(
        min(max(rows_per_core, _MIN_HOT_KEY_THRESHOLD), _MAX_HOT_KEY_THRESHOLD)
    )
    if num_splits is None:
        return detector.of_short_keys(changes)
    # This size balances the rows per chunk against the number of boundary runs to merge for the hottest key.
    chunk_size = math.isqrt(2 * max(distribution.excess))
    if sum(distribution.excess) > _HOT_SHARE_THRESHOLD * distribution.total:
        return detector.of_long_keys(changes, chunk_size)
    hot_key_runs = detector.of_long_keys(changes.filter(num_splits > 1), chunk_size)
    return detector.of_short_keys(changes.filter(num_splits == 1)).unionByName(
        hot_key_runs
    )
