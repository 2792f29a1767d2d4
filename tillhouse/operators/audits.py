"""Data quality audits for stored tables. Summary counts are zero, rather than missing, for an empty table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import ColumnOrName, explode_rows, all_not_null
from tillhouse.functions.money import ratio, total
from tillhouse.operators.runs import END, START


def table_totals(
    df: DataFrame, current_condition: str | None = None, net_column: str | None = None
) -> DataFrame:
    """Return the row count, the count of rows matching a SQL condition, and total net revenue where applicable."""
    return df.agg(
        count("*").alias("row_count"),
        count_if(expr(current_condition or "true")).alias("current_count"),
        (total(net_column, 6) if net_column else lit(None).cast("decimal(38,6)")).alias(
            "net_total"
        ),
    )


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check whether a candidate key is unique, counting rows, null-key rows, distinct keys and duplicate keys."""
    key_not_null = all_not_null(keys)
    counts = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .agg(
            _sum_or_zero("_rows").alias("row_count"),
            _sum_or_zero(when(~key_not_null, col("_rows"))).alias("null_key_rows"),
            count_if(key_not_null).alias("distinct_keys"),
            count_if(key_not_null & (col("_rows") > 1)).alias("repeated_keys"),
        )
    )
    return counts.withColumn("is_unique", col("row_count") == col("distinct_keys"))


def null_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of nulls in each column."""
    counts = df.agg(
        count("*").alias("_rows"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    return counts.select(
        explode_rows(
            {"column_name": name, "row_count": col("_rows"), "null_count": col(name)}
            for name in columns
        )
    ).withColumn("null_pct", ratio(col("null_count") * 100, col("row_count")))


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and null count, along with the table's row count."""
    type_map = create_map(*(lit(part) for column in df.dtypes for part in column))
    data_type = type_map[col("column_name")].alias("data_type")
    return null_audit(df, df.columns).select(
        "column_name", data_type, "row_count", "null_count"
    )


def orphan_audit(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Count facts by foreign key status: null, unmatched, matching a closed version, or matching a current row.

    Facts are pre-aggregated by key, so a hot or null key contributes only one row to the join.
    """
    is_open = isnull(END) if END in dimension.columns else lit(True)
    fact_counts = facts.groupBy(key).agg(count("*").alias("_facts"))
    status_conditions = {
        "missing_key": isnull(key),
        "unmatched_key": isnotnull(key) & isnull("_open"),
        "closed_version": ~col("_open"),
        "resolved": col("_open"),
    }
    return fact_counts.join(
        dimension.select(key, is_open.alias("_open")), key, "left"
    ).agg(
        _sum_or_zero("_facts").alias("total_facts"),
        *(
            _sum_or_zero(when(condition, col("_facts"))).alias(name)
            for name, condition in status_conditions.items()
        ),
    )


def version_counts(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with multiple versions, dense-ranked by descending version count.

    Only the distinct counts are ranked. For n rows there are at most sqrt(2n) of them, since their sum cannot exceed n.
    """
    counts = (
        history.groupBy(*keys)
        .agg(count("*").alias("version_count"))
        .filter("version_count > 1")
    )
    rank = row_number().over(Window.orderBy(desc("version_count")))
    ranks = counts.select("version_count").distinct().withColumn("count_rank", rank)
    return counts.join(broadcast(ranks), "version_count").select(
        *keys, "version_count", "count_rank"
    )


def scd_integrity(
    history: DataFrame, keys: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Count gaps, overlaps, empty intervals and open-version violations in an SCD Type 2 dimension with date bounds.

    Each version is compared with the next, ordered by start date and surrogate key. When versions share a start date,
    all but the last have a successor starting on that same date. These are checked in an aggregation, so the window
    processes only one row per key and day.
    """
    start, end = col(START), col(END)
    per_start = history.groupBy(*keys, START).agg(
        count("*").alias("versions"),
        count_if(end.isNull()).alias("open"),
        count_if(end < start).alias("inverted"),
        count_if(end <= start).alias("empty"),
        max_by(end, surrogate_key).alias("last_end"),
    )
    last_end = col("last_end")
    next_start = col("next_start")
    gaps = (
        col("inverted")
        - _indicator(last_end < start)
        + _indicator(last_end < next_start)
    )
    overlaps = (
        (col("versions") - col("empty"))
        - _indicator(last_end.isNull() | (last_end > start))
        + _indicator(
            next_start.isNotNull() & (last_end.isNull() | (last_end > next_start))
        )
    )
    per_id = (
        per_start.withColumn(
            "next_start", lead(START).over(Window.partitionBy(*keys).orderBy(START))
        )
        .withColumns({"gaps": gaps, "overlaps": overlaps})
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("versions", "open", "gaps", "overlaps", "empty")
            )
        )
    )
    violation_count = col("gaps") + col("overlaps") + col("empty")
    return per_id.agg(
        _sum_or_zero("versions").alias("version_count"),
        count("*").alias("id_count"),
        _sum_or_zero("open").alias("current_count"),
        _sum_or_zero(col("versions") - col("open")).alias("historical_count"),
        count_if(col("open") == 0).alias("ids_without_open"),
        count_if(col("open") > 1).alias("ids_with_many_open"),
        _sum_or_zero("gaps").alias("gap_count"),
        _sum_or_zero("overlaps").alias("overlap_count"),
        _sum_or_zero("empty").alias("empty_count"),
        count_if((col("open") == 1) & (violation_count == 0)).alias("sound_ids"),
    )


def dimension_sizing(
    df: DataFrame, candidates: Mapping[str, Sequence[str]], max_history_keys: int
) -> DataFrame:
    """Count each candidate dimension's distinct keys; recommend SCD Type 2 up to ``max_history_keys``, else Type 1."""
    counts = df.agg(
        *(count_distinct(*keys).alias(name) for name, keys in candidates.items())
    )
    cardinalities = counts.select(
        explode_rows(
            {"dimension": name, "distinct_keys": col(name)} for name in candidates
        )
    )
    return cardinalities.withColumn(
        "scd_type", when(col("distinct_keys") <= max_history_keys, 2).otherwise(1)
    )


def _sum_or_zero(column: ColumnOrName) -> Column:
    return zeroifnull(F.sum(column))


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
