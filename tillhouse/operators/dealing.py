"""Repartitioning that keeps each task's sort size bounded as the table grows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillhouse.functions.columns import ColumnOrName
from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.skew import measure_key_distributions
from tillhouse.session import shuffle_partitions

# Rows times columns. Sorting this many short values takes about 200 MB.
_VALUES_PER_TASK = 10_000_000
_COLUMNS_OF_A_WIDE_ROW = 12


def required_sort_partitions(rows: DataFrame, count: int) -> int:
    """Return the number of partitions needed to sort ``count`` rows of this width in memory."""
    return count // _rows_per_task(rows) + 1


def repartition_for_sort(
    rows: DataFrame, by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Repartition to the session's shuffle partition count, or higher if needed to sort about ``count`` rows."""
    num_partitions = required_sort_partitions(rows, count)
    return (
        rows.repartition(num_partitions, *by)
        if num_partitions > shuffle_partitions(rows.sparkSession)
        else rows.repartition(*by)
    )


def repartition_for_ranking(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large, wide table by key before selecting the top row per key, rather than after.

    Otherwise each task sorts its entire input, which takes about twenty times its Parquet size. Key skew is measured
    first: hot keys are salted across partitions, and only in that case do the top rows need a second shuffle.
    """
    if len(rows.columns) < _COLUMNS_OF_A_WIDE_ROW or fits_broadcast(rows):
        return rows
    (distribution,) = measure_key_distributions(rows, keys)
    salt_count = distribution.pieces(_rows_per_task(rows))
    return repartition_for_sort(
        rows,
        keys if salt_count is None else [*keys, spark_partition_id() % salt_count],
        distribution.total,
    )


def _rows_per_task(rows: DataFrame) -> int:
    return _VALUES_PER_TASK // len(rows.columns)
