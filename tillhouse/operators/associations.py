"""Pairwise correlation and association measures between columns, computed without comparing pairs of rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    covar_pop,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.columns import explode_rows, all_not_null
from tillhouse.operators.distributions import NUMERIC_TYPE, bin_number
from tillhouse.operators.joins import resolve_keys
from tillhouse.operators.numbering import running_total
from tillhouse.sources.scratch import pin

PAIR_COLUMNS = ["first_column", "second_column"]

_SIDES = ("first", "second")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlation per column pair over rows where both are non-null; null if either is constant."""
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    return numeric_df.agg(
        array(
            *(_pearson_correlation(*pair) for pair in combinations(columns, 2))
        ).alias("pairs")
    ).select(inline("pairs"))


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman correlation (Pearson on ranks, with ties averaged), which is robust to outliers.

    Each pair is ranked over the rows where both columns are non-null. Only counts per distinct value pair are shuffled.
    """
    contingency = pin(pair_counts(df, columns))
    values = contingency.select(
        *PAIR_COLUMNS,
        "row_count",
        explode_rows({"side": side, "code": col(f"{side}_code")} for side in _SIDES),
    )
    frequencies = values.groupBy(*PAIR_COLUMNS, "side", "code").agg(
        F.sum("row_count").alias("uses")
    )
    pair_totals = contingency.groupBy(*PAIR_COLUMNS).agg(
        F.sum("row_count").alias("pair_count")
    )
    ranked = running_total(
        frequencies, ["code"], "uses", "rows_up_to", [*PAIR_COLUMNS, "side"]
    ).join(broadcast(pair_totals), PAIR_COLUMNS)
    centred_ranks = pin(
        ranked.withColumn("rank", expr("rows_up_to - (uses + pair_count) / 2"))
    )

    lookups = []
    for side in _SIDES:
        ranks = centred_ranks.filter(col("side") == side).selectExpr(
            *PAIR_COLUMNS, f"code AS {side}_code", f"rank AS {side}_rank"
        )
        lookups.append((ranks, [*PAIR_COLUMNS, f"{side}_code"]))

    def sum_rank_products(left: str, right: str) -> Column:
        return F.sum(col("row_count") * col(f"{left}_rank") * col(f"{right}_rank"))

    coefficient = try_divide(
        sum_rank_products(*_SIDES),
        sqrt(
            sum_rank_products("first", "first") * sum_rank_products("second", "second")
        ),
    )
    by_pair = resolve_keys(contingency, lookups).groupBy(*PAIR_COLUMNS)
    return by_pair.agg(
        F.sum("row_count").alias("pair_count"), coefficient.alias("correlation")
    )


def associations(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute Spearman correlation for each pair of numeric columns and Cramer's V for every other pair.

    For Cramer's V, each distinct string is a category, and numeric columns are split into equal-width ``bins`` between
    their minimum and maximum. The association is null if no row has both values or if either column is constant.
    """
    columns = [*numeric, *categorical]
    df = pin(
        df.select(*(col(name).cast(NUMERIC_TYPE) for name in numeric), *categorical)
    )
    value_ranges = df.agg(
        *(struct(F.min(name), F.max(name) - F.min(name)) for name in numeric)
    ).first()
    binned = {
        name: when(
            isnotnull(name),
            bin_number(col(name), *(lit(x or 0) for x in value_range), bins),
        ).cast("string")
        for name, value_range in zip(numeric, value_ranges)
    }
    contingency = pin(
        pair_counts(df.withColumns(binned), columns).filter(
            col("second_column").isin(*categorical)
        )
    )
    scores = (
        rank_correlations(df, numeric)
        .union(cramers_v(contingency))
        .toDF(*PAIR_COLUMNS, "pair_count", "association")
    )

    methods = (
        {
            **dict(zip(PAIR_COLUMNS, pair)),
            "method": "spearman" if pair[1] in numeric else "cramers_v",
        }
        for pair in combinations(columns, 2)
    )
    all_pairs = df.sparkSession.range(1, numPartitions=1).select(explode_rows(methods))
    return all_pairs.join(scores, PAIR_COLUMNS, "left").fillna(0, "pair_count")


def pair_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a contingency table for each column pair in one scan, excluding nulls. The columns must share a type."""
    value_pairs = explode_rows(
        {
            "first": first,
            "second": second,
            "first_code": col(columns[first]),
            "second_code": col(columns[second]),
        }
        for first, second in combinations(range(len(columns)), 2)
    )
    counts = (
        df.select(value_pairs)
        .dropna()
        .groupBy("first", "second", "first_code", "second_code")
        .count()
    )
    column_names = lit(list(columns))
    return counts.select(
        get(column_names, "first").alias("first_column"),
        get(column_names, "second").alias("second_column"),
        "first_code",
        "second_code",
        col("count").alias("row_count"),
    )


def cramers_v(contingency: DataFrame) -> DataFrame:
    """Compute Cramer's V from :func:`pair_counts` output, ranging from 0 (independent) to 1 (fully associated).

    Applies Bergsma's bias correction (2013), without which a column with many rare values gets inflated scores.
    """
    marginals = []
    for side in _SIDES:
        join_keys = [*PAIR_COLUMNS, f"{side}_code"]
        marginals.append(
            (
                contingency.groupBy(*join_keys).agg(
                    F.sum("row_count").alias(f"{side}_total")
                ),
                join_keys,
            )
        )
    with_marginals = resolve_keys(contingency, marginals)
    pair_stats = with_marginals.groupBy(*PAIR_COLUMNS).agg(
        F.sum("row_count").alias("pair_count"),
        count_distinct("first_code").alias("first_levels"),
        count_distinct("second_code").alias("second_levels"),
        expr("sum(row_count / first_total * row_count / second_total) - 1").alias(
            "phi_squared"
        ),
    )
    degrees_of_freedom = [col(f"{side}_levels").cast("double") - 1 for side in _SIDES]
    n_minus_one = col("pair_count") - 1
    numerator = greatest(
        col("phi_squared") * n_minus_one
        - degrees_of_freedom[0] * degrees_of_freedom[1],
        lit(0.0),
    )
    denominator = least(*(dof * (n_minus_one - dof) for dof in degrees_of_freedom))
    corrected_v = when(denominator > 0, least(sqrt(numerator / denominator), lit(1.0)))
    return pair_stats.select(
        *PAIR_COLUMNS, "pair_count", corrected_v.alias("cramers_v")
    )


def _pearson_correlation(first_column: str, second_column: str) -> Column:
    both_not_null = all_not_null([first_column, second_column])
    x = when(both_not_null, col(first_column))
    y = when(both_not_null, col(second_column))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y))
    return struct(
        lit(first_column).alias("first_column"),
        lit(second_column).alias("second_column"),
        count(x).alias("pair_count"),
        when(has_variance, greatest(least(coefficient, lit(1.0)), lit(-1.0))).alias(
            "correlation"
        ),
    )
