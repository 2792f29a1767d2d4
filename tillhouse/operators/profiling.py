"""Column profiling, with values treated as strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_count,
    struct,
    trim,
    when,
    xxhash64,
)

from tillhouse.functions.columns import explode_rows
from tillhouse.functions.money import ratio
from tillhouse.operators.joins import split_by_bloom_filter
from tillhouse.operators.skew import with_merge_bucket
from tillhouse.sources.scratch import pin

# A HyperLogLog sketch with 2**15 registers takes 16 KB and has a standard error of 0.6%.
_SKETCH_BITS = 15


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` for each ``column_name`` and ``column_value``, including nulls, in one scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "column_value")
    return unpivoted.groupBy("column_name", "column_value").agg(
        count("*").alias("row_count")
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` with each count's fraction of all rows."""
    total_rows = df.agg(count("*")).scalar()
    return value_counts(df, columns).withColumn(
        "row_share", ratio(col("row_count"), total_rows)
    )


def fill_missing_column_summaries(
    summary: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Ensure the summary has a row for every column, even one with no values, defaulting ``count_columns`` to zero."""
    all_columns = summary.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return all_columns.join(summary, "column_name", "left").fillna(
        0, list(count_columns)
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null, null and distinct counts and its mode (the smallest value on a tie)."""
    non_null_count = when(isnotnull("column_value"), col("row_count"))
    most_frequent = F.min(
        when(non_null_count.isNotNull(), struct(-non_null_count, "column_value"))
    )["column_value"]
    summary = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(non_null_count).alias("value_count"),
            F.sum(when(non_null_count.isNull(), col("row_count"))).alias("null_count"),
            count("column_value").alias("distinct_count"),
            most_frequent.alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )
    return fill_missing_column_summaries(
        summary, columns, ["value_count", "null_count", "distinct_count", "top_count"]
    )


def approx_distinct(
    df: DataFrame, columns: Sequence[str], period: Column, period_column: str
) -> DataFrame:
    """Estimate each column's distinct count per period and overall, with the overall row labelled 'all'.

    HyperLogLog sketches are built in one scan and merged for both estimates. Values are hashed first because the
    sketch ignores empty strings.
    """
    hashed = df.select(
        period.alias("_period"),
        *(when(isnotnull(name), xxhash64(name)).alias(name) for name in columns),
    )
    groups = with_merge_bucket(hashed).groupBy("_period", "_lane")
    sketches = groups.agg(
        *(
            struct(
                lit(name).alias("column_name"),
                count(name).alias("value_count"),
                hll_sketch_agg(name, _SKETCH_BITS).alias("sketch"),
            ).alias(name)
            for name in columns
        )
    )
    with_rollup = sketches.withColumn(
        period_column, explode(array(col("_period").cast("string"), lit("all")))
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode_rows(
            {period_column: "all", "column_name": name, "value_count": 0}
            for name in columns
        )
    )
    return (
        with_rollup.select(period_column, inline(array(*columns)))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(period_column, "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("approx_distinct"),
        )
    )


def duplicate_rows(
    df: DataFrame, columns: Sequence[str], file_column: str, loaded_at_column: str
) -> DataFrame:
    """Return each group of duplicates on ``columns`` with its row count, file count, and first and last load times.

    Rows are wide and duplicates are rare, so only row hashes are shuffled at first. A Bloom filter of duplicate hashes
    selects the candidates without shuffling the table. These are then compared in full, so the result is exact.
    """
    hashed = df.withColumn("_row_hash", xxhash64(*columns))
    duplicate_hashes = pin(
        hashed.groupBy("_row_hash").count().filter("count > 1").drop("count")
    )
    candidates, _ = split_by_bloom_filter(hashed, duplicate_hashes, ["_row_hash"])
    return (
        candidates.groupBy(*columns)
        .agg(
            count("*").alias("copy_count"),
            count_distinct(file_column).alias("file_count"),
            F.min(loaded_at_column).alias(f"first_{loaded_at_column}"),
            F.max(loaded_at_column).alias(f"last_{loaded_at_column}"),
        )
        .filter("copy_count > 1")
    )


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows for each combination of null columns. Complete rows have an empty ``missing_columns``."""
    pattern_counts = df.groupBy(*(isnull(name).alias(name) for name in columns)).agg(
        count("*").alias("row_count")
    )
    return pattern_counts.select(
        concat_ws(",", *(when(col(name), name) for name in columns)).alias(
            "missing_columns"
        ),
        sum(col(name).cast("int") for name in columns).alias("missing_count"),
        "row_count",
        ratio(col("row_count"), df.agg(count("*")).scalar()).alias("row_share"),
    )


def text_statistics(counts: DataFrame) -> DataFrame:
    """Compute per-column length statistics and count words, character classes, and blank, padded or non-ASCII values.

    Expects :func:`value_counts` output. Each distinct value is examined once, in full, and weighted by its count.
    """
    text = col("column_value")
    weight = col("row_count")
    patterns = {
        "word_count": r"[^\s\p{Z}]+",
        "upper_case_letters": r"\p{Lu}",
        "lower_case_letters": r"\p{Ll}",
        "digits": r"\p{Nd}",
        "punctuation_marks": r"\p{P}",
    }
    quality_checks = {
        "blank_values": trim(text) == "",
        "padded_values": (trim(text) != "") & (trim(text) != text),
        "non_ascii_values": octet_length(text) > length(text),
    }
    return (
        counts.filter(text.isNotNull())
        .groupBy("column_name")
        .agg(
            F.min(length(text)).alias("min_length"),
            ratio(F.sum(length(text) * weight), F.sum(weight)).alias("mean_length"),
            F.max(length(text)).alias("max_length"),
            *(
                F.sum(regexp_count(text, lit(pattern)) * weight).alias(name)
                for name, pattern in patterns.items()
            ),
            *(
                F.sum(when(condition, weight).otherwise(0)).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
