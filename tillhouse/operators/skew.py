"""Data skew mitigation: hot key detection and bucketed sketch merging."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    get,
    lit,
    spark_partition_id,
)

from tillhouse.functions.keys import hash_bucket

BUCKETS = 4096
_MERGE_BUCKETS = 1024


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows across its keys.

    Rows are counted per hash bucket instead of per key, so the size is fixed regardless of key cardinality. A hot
    key appears as its bucket's ``excess`` over the median row count. Other keys in that bucket are treated as hot too.
    """

    keys: Sequence[str]
    total: int
    excess: Sequence[int]

    def pieces(self, max_rows: int) -> Column | None:
        """Return the number of ``max_rows``-sized splits for each row's key, or None if no key needs splitting."""
        split_counts = [excess_rows // max_rows + 1 for excess_rows in self.excess]
        if max(split_counts) == 1:
            return None
        splits_by_bucket = from_json(lit(json.dumps(split_counts)), "array<int>")
        return get(splits_by_bucket, hash_bucket(self.keys, BUCKETS).cast("int"))


def measure_key_distributions(
    df: DataFrame, *key_sets: Sequence[str]
) -> list[KeyDistribution]:
    """Measure the row distribution for each set of keys in a single scan of only the key columns."""
    bucket_ids = [
        hash_bucket(keys, BUCKETS) + index * BUCKETS
        for index, keys in enumerate(key_sets)
    ]
    counts = dict(
        df.select(explode(array(*bucket_ids)).alias("slot"))
        .groupBy("slot")
        .count()
        .collect()
    )
    distributions = []
    for index, keys in enumerate(key_sets):
        sizes = [counts.get(index * BUCKETS + bucket, 0) for bucket in range(BUCKETS)]
        median_size = median_low(sizes)
        distributions.append(
            KeyDistribution(
                keys, sum(sizes), [max(size - median_size, 0) for size in sizes]
            )
        )
    return distributions


def with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add a ``_lane`` bucket column for pre-aggregating sketches, so that no single task has to merge them all."""
    return df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS)
