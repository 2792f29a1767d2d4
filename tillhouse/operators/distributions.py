"""Distribution statistics for numeric columns: quantiles, moments and histograms.

Exact statistics are computed from counts per distinct value. Spark's built-in exact percentile collects all of a
column's distinct values in one task; here they stay distributed and quantiles are located with a running total.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    floor,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import explode_rows
from tillhouse.functions.money import ratio
from tillhouse.operators.numbering import running_total
from tillhouse.operators.profiling import fill_missing_column_summaries, value_counts
from tillhouse.operators.skew import with_merge_bucket
from tillhouse.sources.scratch import pin

# Common type for profiled values. It exactly represents any 32-bit integer and any price to four decimal places.
NUMERIC_TYPE = "decimal(18,4)"
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def numeric_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` for each ``column_name`` and non-null numeric ``column_value``."""
    numeric_df = df.select(*(col(name).cast(NUMERIC_TYPE) for name in columns))
    return value_counts(numeric_df, columns).filter("column_value IS NOT NULL")


def cumulative_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`numeric_value_counts` with ``rows_up_to``, the column's count of values at or below each value."""
    return running_total(
        numeric_value_counts(df, columns),
        ["column_value"],
        "row_count",
        "rows_up_to",
        ["column_name"],
    )


def summarize_distribution(
    cumulative_counts: DataFrame, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max, skewness and interpolated quantiles per column.

    Expects the output of :func:`cumulative_value_counts`.
    """
    value = col("column_value")
    weight = col("row_count")
    count = col("value_count")
    means = cumulative_counts.groupBy("column_name").agg(
        F.sum(weight).alias("value_count"),
        ratio(F.sum(value * weight), F.sum(weight)).alias("mean_value"),
    )

    def sum_deviations(power: int) -> Column:
        weighted_sum = F.sum(weight * F.pow(value - col("mean_value"), power))
        return when(F.min(value) < F.max(value), weighted_sum).otherwise(0.0)

    def interpolate_quantile(probability: float) -> Column:
        position = (count - 1) * probability
        lower, upper = (
            F.min(when(col("rows_up_to") > round_fn(position), value))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    return (
        cumulative_counts.join(broadcast(means), "column_name")
        .groupBy("column_name", "value_count", "mean_value")
        .agg(
            sqrt(try_divide(sum_deviations(2), count - 1)).alias("std_dev"),
            F.min(value).cast("double").alias("min_value"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            F.max(value).cast("double").alias("max_value"),
            try_divide(
                sum_deviations(3) / count, F.pow(sum_deviations(2) / count, 1.5)
            ).alias("skewness"),
        )
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact summary statistics and quartiles, one row per column."""
    return fill_missing_column_summaries(
        summarize_distribution(cumulative_value_counts(df, columns)).drop("skewness"),
        columns,
        ["value_count"],
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], sketch_size: int = 16_384
) -> DataFrame:
    """Estimate each column's quartiles in one scan, without shuffling the input rows.

    At the default size, the KLL sketch has a rank error of about 0.02%. Values are scaled by 10,000 to integers
    rather than cast to doubles, so each estimate is exactly a value from the column.
    """
    resolution = Decimal("0.0001")
    by_bucket = with_merge_bucket(df.select(*columns)).groupBy("_lane")
    sketches = by_bucket.agg(
        *(
            struct(
                lit(name).alias("column_name"),
                F.count(name).alias("value_count"),
                kll_sketch_agg_bigint(
                    (col(name).cast(NUMERIC_TYPE) * 10_000).cast("bigint"), sketch_size
                ).alias("kll"),
            ).alias(name)
            for name in columns
        )
    )
    merged = (
        sketches.select(inline(array(*columns)))
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_bigint("kll", sketch_size).alias("kll"),
        )
    )

    def estimate_quantile(probability: float) -> Column:
        scaled_value = kll_sketch_get_quantile_bigint("kll", lit(probability))
        return when(col("value_count") > 0, scaled_value * resolution).cast(
            NUMERIC_TYPE
        )

    return fill_missing_column_summaries(merged, columns, ["value_count"]).select(
        "column_name",
        explode_rows(
            {
                "quartile": quartile,
                "value_count": col("value_count"),
                "approx_value": estimate_quantile(quartile / 4),
            }
            for quartile in (1, 2, 3)
        ),
    )


def bin_number(value: Column, min_value: Column, span: Column, bins: int) -> Column:
    """Return the 1-based equal-width bin number of a decimal value. The last bin includes the range's upper bound."""
    bin_index = call_function("div", (value - min_value) * bins, span)
    return when(span > 0, least(bin_index + 1, lit(bins))).otherwise(1).cast("int")


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Build an equal-width histogram over each column's range, including empty bins. A constant column has one bin.

    Bins include their lower bound and exclude their upper bound, except that the last includes the maximum. Bins are
    assigned by integer division of decimals, so rounding never puts a boundary value in the wrong bin.
    """
    counts = pin(numeric_value_counts(df, columns))
    min_value, span = col("low"), col("span")
    ranges = counts.groupBy("column_name").agg(
        F.min("column_value").alias("low"),
        (F.max("column_value") - F.min("column_value")).alias("span"),
    )
    bin_counts = (
        counts.join(broadcast(ranges), "column_name")
        .groupBy(
            "column_name",
            bin_number(col("column_value"), min_value, span, bins).alias("bin_no"),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )

    def get_bin_edge(edge_index: Column) -> Column:
        return (min_value + span * edge_index / bins).cast("decimal(24,6)")

    all_bins = ranges.withColumn(
        "bin_no", explode(sequence(lit(1), when(span > 0, bins).otherwise(1)))
    )
    return all_bins.join(bin_counts, ["column_name", "bin_no"], "left").select(
        "column_name",
        "bin_no",
        get_bin_edge(col("bin_no") - 1).alias("lower_bound"),
        get_bin_edge(col("bin_no")).alias("upper_bound"),
        zeroifnull("row_count").alias("row_count"),
    )
