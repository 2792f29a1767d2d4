"""Running totals, row numbers and surrogate keys, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.keys import hash_bucket
from tillhouse.sources.scratch import pin

_KEY_BUCKETS = 65_536


def running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` within each ``by`` group. ``order_by`` must have no ties.

    Rows are range-partitioned and summed in parallel. Each partition's starting offset is computed from one subtotal
    per partition, so that window processes at most ``spark.sql.shuffle.partitions`` rows per group.
    """
    partitioned = pin(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    partition_keys = [*by, "_range"]
    subtotals = partitioned.groupBy(*partition_keys).agg(
        F.sum(value).alias("_subtotal")
    )
    offset = F.sum("_subtotal").over(Window.partitionBy(*by).orderBy("_range")) - col(
        "_subtotal"
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(
            subtotals.select(*partition_keys, offset.alias("_offset")), partition_keys
        )
        .withColumn(output_column, col("_offset") + F.sum(value).over(running_window))
        .select(*df.columns, output_column)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` may mix sort directions and null orderings."""
    return running_total(df, order_by, lit(1), output_column)


def number_distinct(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Return the distinct combinations of the columns, numbered from 1 in ascending order."""
    return number_rows(df.select(*columns).distinct(), columns, output_column)


def assign_identity(
    df: DataFrame,
    surrogate_key: str,
    natural_key: Sequence[str],
    above: int | Column = 0,
) -> DataFrame:
    """Assign a unique surrogate key greater than ``above`` to each row that lacks one, as the first column.

    Rows are hashed into buckets by their natural key, which must be unique, and each bucket generates keys with its own
    offset modulo the bucket count. Keys depend only on the data, so they are deterministic across task retries and
    repartitioning. They may have gaps.
    """
    existing_key = (
        col(surrogate_key) if surrogate_key in df.columns else lit(None).cast("bigint")
    )
    bucket = hash_bucket(natural_key, _KEY_BUCKETS)
    row_number = (
        F.row_number()
        .over(
            Window.partitionBy(bucket).orderBy(existing_key.isNotNull(), *natural_key)
        )
        .cast("bigint")
    )
    new_key = (row_number - 1) * _KEY_BUCKETS + bucket + 1 + above
    return df.select(
        coalesce(existing_key, new_key).alias(surrogate_key),
        *(name for name in df.columns if name != surrogate_key),
    )
