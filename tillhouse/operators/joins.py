"""Joins between potentially skewed fact tables and dimensions with one row per key.

A dimension within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. For a larger one, hot keys in the facts are
detected and salted. Adaptive query execution alone is not enough: it detects skew from compressed sizes, and
duplicate rows compress to almost nothing.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillhouse.functions.columns import unique_column_name
from tillhouse.operators.ranking import KEY_HASH, with_key_hash
from tillhouse.operators.runs import END, START
from tillhouse.operators.scd import current_rows
from tillhouse.operators.skew import BUCKETS, measure_key_distributions
from tillhouse.session import shuffle_partitions

JoinType = Literal["inner", "left", "left_semi", "left_anti"]
Lookup = tuple[DataFrame, Sequence[str]]

_MIN_ROWS_PER_SALT = 2_000
# With this many keys per 64-bit word, the Bloom filter's false positive rate is about 1 in 30.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MIN_BLOOM_WORDS = 2**14
_MAX_BLOOM_WORDS = 2**21


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join facts to one dimension."""
    return resolve_keys(facts, [(dimension, on)], how)


def join_current(
    facts: DataFrame, history: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join facts to the open versions of an SCD Type 2 dimension."""
    return join_dimension(facts, current_rows(history).drop(START, END), on, how)


def join_aggregated_facts(
    totals: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    attributes: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Join dimension attributes to facts that are pre-aggregated to a few rows per key and so have no hot keys.

    A side that still has the key hash it was grouped or ranked by is not shuffled again. Both sides grow with the
    data and Spark underestimates intermediate result sizes, so a sort-merge join is forced to prevent a broadcast.
    """
    totals, dimension = (
        df if KEY_HASH in df.columns else with_key_hash(df, on)
        for df in (totals, dimension)
    )
    return totals.join(
        dimension.select(KEY_HASH, *on, *attributes).hint("merge"), [KEY_HASH, *on], how
    ).drop(KEY_HASH)


def join_with_prefilter(
    large_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left_semi", "left_anti"],
    unique: bool = False,
    tasks: int = 1,
) -> DataFrame:
    """Join a large table to a materialized lookup covering a subset of its keys, shuffling only possible matches.

    If the lookup is too large to broadcast, the table is prefiltered with :func:`split_by_bloom_filter`. Set ``unique``
    if the table's keys are unique: that join then skips the skew detection pass and uses at least ``tasks`` partitions.
    """
    if fits_broadcast(lookup_df):
        return join_dimension(large_df, lookup_df, on, how)
    candidates, unmatched = split_by_bloom_filter(large_df, lookup_df, on)
    joined = (
        _salted_join(candidates, lookup_df, on, how, None, tasks)
        if unique
        else join_dimension(candidates, lookup_df, on, how)
    )
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def split_by_bloom_filter(
    large_df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into rows that may match a materialized lookup and rows that cannot.

    Each lookup key sets a few bits in one word of a broadcast Bloom filter, sized at one byte per key up to a limit.
    """
    num_words = min(
        max(lookup_df.count() // _KEYS_PER_WORD, _MIN_BLOOM_WORDS), _MAX_BLOOM_WORDS
    )
    word_column, mask_column, bits_column = (
        unique_column_name(large_df, name) for name in ("_word", "_mask", "_bits")
    )
    key_hash = xxhash64(*on)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    bloom_columns = {
        word_column: shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words,
        mask_column: reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks),
    }
    bloom_filter = (
        _align_key_types(lookup_df, large_df, on)
        .withColumns(bloom_columns)
        .groupBy(word_column)
        .agg(bit_or(mask_column).alias(bits_column))
    )
    probed = large_df.withColumns(bloom_columns).join(
        broadcast(bloom_filter), word_column, "left"
    )
    may_match = (
        col(bits_column).bitwiseAND(col(mask_column)).eqNullSafe(col(mask_column))
    )
    return probed.filter(may_match).drop(*bloom_columns, bits_column), probed.filter(
        ~may_match
    ).drop(*bloom_columns, bits_column)


def resolve_keys(
    facts: DataFrame, lookups: Sequence[Lookup], how: JoinType = "inner"
) -> DataFrame:
    """Star-join facts to each ``(dimension, join keys)`` in turn. Streaming facts are joined without skew detection."""
    broadcast_flags = [fits_broadcast(dimension) for dimension, _ in lookups]
    shuffle_join_keys = [
        on
        for (_, on), can_broadcast in zip(lookups, broadcast_flags)
        if not can_broadcast
    ]
    salt_counts = {}
    if shuffle_join_keys and not facts.isStreaming:
        # Cap the splits at the bucket count, so replicating the hot buckets' rows at most doubles a dimension.
        target_splits = min(4 * shuffle_partitions(facts.sparkSession), BUCKETS)
        for distribution in measure_key_distributions(facts, *shuffle_join_keys):
            salt_counts[tuple(distribution.keys)] = distribution.pieces(
                max(distribution.total // target_splits, _MIN_ROWS_PER_SALT)
            )
    for (dimension, on), can_broadcast in zip(lookups, broadcast_flags):
        facts = _salted_join(
            facts,
            broadcast(dimension) if can_broadcast else dimension,
            on,
            how,
            salt_counts.get(tuple(on)),
        )
    return facts


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def _align_key_types(
    dimension: DataFrame, facts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Cast the dimension's join keys to the fact table's types so that equal keys hash identically."""
    return dimension.withColumns(
        {name: col(name).try_cast(facts.schema[name].dataType) for name in on}
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: JoinType,
    salt_count: Column | None,
    tasks: int = 1,
) -> DataFrame:
    dimension, join_keys = _align_key_types(dimension, facts, on), list(on)
    salt_column = unique_column_name(facts, "_salt")
    hash_column = unique_column_name(facts, KEY_HASH)
    if salt_count is not None:
        # Salt by input partition ID, which spreads even identical rows and is stable across task retries.
        facts = facts.withColumn(salt_column, spark_partition_id() % salt_count)
        dimension = dimension.withColumn(
            salt_column, explode(sequence(lit(0), salt_count - 1))
        )
        join_keys.append(salt_column)
    # Integer keys sort as fast as a hash, so hashing them would only add eight bytes to every shuffled row.
    if not isinstance(facts.schema[on[0]].dataType, IntegralType):
        facts, dimension = (
            df.withColumn(hash_column, xxhash64(*join_keys))
            for df in (facts, dimension)
        )
        join_keys.insert(0, hash_column)
    if tasks > shuffle_partitions(facts.sparkSession):
        # Spark shuffles the facts to match the dimension's partitioning.
        dimension = dimension.repartition(tasks, *join_keys)
    return facts.join(dimension, join_keys, how).drop(hash_column, salt_column)
