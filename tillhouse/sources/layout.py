"""Range clustering of output files to enable data skipping."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    rand,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.columns import unique_column_name
from tillhouse.operators.dealing import required_sort_partitions
from tillhouse.operators.joins import fits_broadcast
from tillhouse.sources.scratch import pin

_SAMPLES_PER_FILE = 200


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that each output file covers a narrow range of ``columns``.

    The input partition ID is the last range key, so a skewed key such as a busy day is spread across files, even if
    its rows are identical.
    """
    if not columns:
        return df
    return df.repartitionByRange(*columns, spark_partition_id()).sortWithinPartitions(
        *columns
    )


def derive_clustered(
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` to a stored source and cluster the result into partitions small enough to sort in memory.

    Range partitioning with :func:`cluster_by_range` computes every row twice, the first time only to choose the range
    boundaries. For a large source, the boundaries are estimated from a transformed sample instead.
    """
    df = transform(source_df)
    if not columns or fits_broadcast(source_df):
        return cluster_by_range(df, columns)
    row_count = source_df.count()
    num_files = max(
        required_sort_partitions(df, row_count),
        source_df.sparkSession.sparkContext.defaultParallelism,
    )
    sample_df = transform(
        source_df.sample(
            min(num_files * _SAMPLES_PER_FILE / max(row_count, 1), 1.0), seed=0
        )
    )
    sample_df = sample_df.select(struct(*columns, F.hash(rand(0))).alias("point"))
    sorted_keys_df = sample_df.agg(sort_array(collect_list("point")).alias("points"))
    bound_indexes = sequence(lit(1).cast("bigint"), lit(num_files))
    bounds = F.transform(
        bound_indexes,
        lambda i: get("points", (i * size("points") / num_files).cast("int")),
    )
    bounds = pin(sorted_keys_df.select(bounds.alias("starts"))).scalar()

    file_col = unique_column_name(df, "_file")
    key_col = unique_column_name(df, "_range_key")
    assigned_df = df.withColumns(
        {file_col: lit(0), key_col: struct(*columns, F.hash(spark_partition_id()))}
    )
    # Binary search for each row's partition ID: the number of range boundaries less than or equal to its key.
    for step in (2**power for power in reversed(range((num_files - 1).bit_length()))):
        at_or_above_bound = get(bounds, col(file_col) + (step - 1)) <= col(key_col)
        assigned_df = assigned_df.withColumn(
            file_col, col(file_col) + when(at_or_above_bound, step).otherwise(0)
        )
    return (
        assigned_df.drop(key_col)
        .repartitionById(num_files, file_col)
        .drop(file_col)
        .sortWithinPartitions(*columns)
    )
