"""Row selection by sort order: deduplication to one row per key, and top-k queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import desc, row_number, xxhash64

from tillhouse.functions.columns import ColumnOrName

KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Add a hash of the keys, for use as the leading column in sort-based grouping.

    Spark sorts fastest on the first column's eight-byte prefix, which IDs such as CUST1234567 mostly share.
    The hash makes that prefix selective without changing the groups. As a named column it also lets
    successive windows share one shuffle and one sort, which an inline expression in each window would not.
    """
    return df.withColumn(KEY_HASH, xxhash64(*keys))


def group_by_hashed_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by the keys and their hash, matching the partitioning of windows and joins on those keys."""
    return with_key_hash(df, keys).groupBy(KEY_HASH, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep_hash: bool = False
) -> DataFrame:
    """Return the latest row for each key, sorting by ``order_by`` descending with nulls last."""
    return first_per_key(df, keys, [desc(name) for name in order_by], keep_hash)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keep_hash: bool = False,
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Safe for hot keys: Spark plans this pattern with a partial ``WindowGroupLimit``, so each task deduplicates locally
    before the shuffle and emits one row per key. Unlike ``max_by`` on a struct, it also allows column pruning.
    Set ``keep_hash`` to retain the key hash, so that a later join on the keys needs no further shuffle.
    """
    rank = row_number().over(Window.partitionBy(KEY_HASH, *keys).orderBy(*order_by))
    deduplicated = (
        with_key_hash(df, keys)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank")
    )
    return deduplicated if keep_hash else deduplicated.drop(KEY_HASH)


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows in sort order, numbered from 1 in a leading column. No task keeps more than ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*")
    )
