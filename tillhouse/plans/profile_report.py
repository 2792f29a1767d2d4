"""Data profiling report for a raw feed, as a single long-format table for notebooks and dashboards."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
    xxhash64,
)

from tillhouse.feed import CATEGORICAL_FIELDS, NUMERIC_FIELDS, RAW_FIELDS, TEXT_FIELDS
from tillhouse.functions.columns import explode_rows
from tillhouse.functions.money import ratio
from tillhouse.functions.parsing import is_number, parse
from tillhouse.operators.associations import cramers_v, pair_counts, rank_correlations
from tillhouse.operators.distributions import (
    cumulative_value_counts,
    summarize_distribution,
)
from tillhouse.operators.profiling import (
    missing_patterns,
    text_statistics,
    value_counts,
)
from tillhouse.operators.sets import union_with_labels, union_results
from tillhouse.plans.policy import cast_feed
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import pin, checkpoint_concurrently

# Type inference thresholds: the share of values that must parse as numbers or dates, and the mean rows per category.
TYPED_SHARE = 0.9
MIN_ROWS_PER_CATEGORY = 10

# An alert is raised when a metric exceeds its threshold.
ALERT_LIMITS = {
    "missing": 0.01,
    "zeros": 0.01,
    "imbalance": 0.75,
    "high_cardinality": 50,
    "skewed": 20,
    "high_association": 0.5,
}

_DECILES = {f"decile_{number}": number / 10 for number in range(1, 10)}


def exploratory_report(raw_df: DataFrame) -> DataFrame:
    """Profile the feed, returning a row per ``metric`` and column or column pair, with ``value`` and optional ``detail``.

    The sections are ``variable`` (inferred types), ``text``, ``missing`` (which fields are null together),
    ``interaction`` (row counts by decile for pairs of numeric fields), ``association`` and ``alert``.
    """
    typed_df = cast_feed(raw_df)
    counts_df, cumulative_df = run_concurrently(
        raw_df.sparkSession,
        [
            partial(pin, value_counts(raw_df, RAW_FIELDS)),
            lambda: pin(cumulative_value_counts(typed_df, NUMERIC_FIELDS)),
        ],
    )
    distributions_df = pin(summarize_distribution(cumulative_df, _DECILES))
    bin_edges = {
        row["column_name"]: sorted({row[name] for name in _DECILES})
        for row in distributions_df.collect()
    }
    pair_counts_df, spearman_df, variables_df = checkpoint_concurrently(
        pair_counts(
            _encode_columns(typed_df, bin_edges), [*NUMERIC_FIELDS, *CATEGORICAL_FIELDS]
        ),
        rank_correlations(typed_df, NUMERIC_FIELDS),
        variable_types(counts_df),
    )
    associations_df = _associations(pair_counts_df, spearman_df)
    text_stats_df = text_statistics(
        counts_df.filter(col("column_name").isin(*TEXT_FIELDS))
    )
    sections = {
        "variable": _unpivot_metrics(
            variables_df.withColumnRenamed("variable_type", "detail"),
            ["column_name", "detail"],
        ),
        "text": _unpivot_metrics(text_stats_df, ["column_name"]),
        "missing": _unpivot_metrics(
            missing_patterns(raw_df, RAW_FIELDS).selectExpr(
                "missing_columns AS detail", "row_count", "row_share"
            ),
            ["detail"],
        ),
        "interaction": _interactions(pair_counts_df, bin_edges),
        "association": associations_df,
        "alert": _alerts(variables_df, distributions_df, associations_df),
    }
    columns = ("section", "column_name", "other_column", "metric", "detail", "value")
    return union_with_labels(sections, "section").select(*columns)


def variable_types(counts_df: DataFrame) -> DataFrame:
    """Infer each string column's variable type from its value counts, and return it with the supporting statistics."""
    value = col("column_value")
    row_count = col("row_count")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    non_null_count = count_where(value.isNotNull())
    stats_df = (
        counts_df.withColumn(
            "number", when(is_number(trim(value)), parse(value, "double"))
        )
        .groupBy("column_name")
        .agg(
            non_null_count.alias("value_count"),
            count(value).alias("distinct_count"),
            ratio(count_where(value.isNull()), F.sum(row_count)).alias("missing_share"),
            ratio(count_where(isnotnull("number")), non_null_count).alias(
                "numeric_share"
            ),
            ratio(
                count_where(isnull("number") & parse(value, "date").isNotNull()),
                non_null_count,
            ).alias("date_share"),
            ratio(count_where(col("number") == 0), non_null_count).alias("zero_share"),
            ratio(F.max(when(value.isNotNull(), row_count)), non_null_count).alias(
                "top_share"
            ),
        )
    )
    variable_type = (
        when(col("value_count") == 0, "empty")
        .when(col("numeric_share") >= TYPED_SHARE, "numeric")
        .when(col("date_share") >= TYPED_SHARE, "date")
        .when(
            col("value_count") >= col("distinct_count") * MIN_ROWS_PER_CATEGORY,
            "categorical",
        )
        .otherwise("text")
    )
    return stats_df.select(
        "column_name", variable_type.alias("variable_type"), *stats_df.columns[1:]
    )


def _encode_columns(
    typed_df: DataFrame, bin_edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Encode numeric columns as decile bin indexes and categorical columns as hashes, so grouping by pairs is cheap."""
    cast_df = typed_df.withColumns(
        {name: col(name).cast("double") for name in NUMERIC_FIELDS}
    )
    codes = {name: xxhash64(name) for name in CATEGORICAL_FIELDS}
    for name in NUMERIC_FIELDS:
        codes[name] = sum(
            ((col(name) > edge).cast("bigint") for edge in bin_edges.get(name, ())),
            lit(0),
        )
    return cast_df.select(
        *(
            when(isnotnull(name), code).cast("bigint").alias(name)
            for name, code in codes.items()
        )
    )


def _unpivot_metrics(wide_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    metrics = [
        col(name).cast("double").alias(name)
        for name in wide_df.columns
        if name not in id_columns
    ]
    return wide_df.select(*id_columns, *metrics).unpivot(
        list(id_columns), None, "metric", "value"
    )


def _interactions(
    pair_counts_df: DataFrame, bin_edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    def get_bin_label(side: str) -> Column:
        labels = []
        for name in NUMERIC_FIELDS:
            bounds = [
                "-inf",
                *(f"{edge:.12g}" for edge in bin_edges.get(name, ())),
                "inf",
            ]
            intervals = lit(
                [f"({low}, {high}]" for low, high in zip(bounds, bounds[1:])]
            )
            labels.append(when(col(f"{side}_column") == name, intervals))
        return get(coalesce(*labels), col(f"{side}_code").cast("int"))

    return pair_counts_df.filter(col("second_column").isin(*NUMERIC_FIELDS)).select(
        col("first_column").alias("column_name"),
        col("second_column").alias("other_column"),
        lit("row_count").alias("metric"),
        concat_ws(" x ", get_bin_label("first"), get_bin_label("second")).alias(
            "detail"
        ),
        col("row_count").cast("double").alias("value"),
    )


def _associations(pair_counts_df: DataFrame, spearman_df: DataFrame) -> DataFrame:
    """Return Spearman's correlation for numeric pairs and Cramer's V for pairs that include a categorical field."""
    pair_exprs = ("first_column AS column_name", "second_column AS other_column")
    cramers_v_df = cramers_v(
        pair_counts_df.filter(col("second_column").isin(*CATEGORICAL_FIELDS))
    )
    return spearman_df.selectExpr(
        *pair_exprs, "'spearman' AS metric", "correlation AS value"
    ).unionByName(
        cramers_v_df.selectExpr(
            *pair_exprs, "'cramers_v' AS metric", "cramers_v AS value"
        )
    )


def _alerts(
    variables_df: DataFrame, distributions_df: DataFrame, associations_df: DataFrame
) -> DataFrame:
    variable_type = col("variable_type")
    distinct_count = col("distinct_count")
    metrics = {
        "missing": col("missing_share"),
        "zeros": when(variable_type == "numeric", col("zero_share")),
        "imbalance": when(distinct_count > 1, col("top_share")),
        "high_cardinality": when(variable_type == "categorical", distinct_count),
        "skewed": F.abs("skewness"),
        "constant": when(distinct_count == 1, col("value_count")),
        "unique": when(
            (distinct_count > 1) & (distinct_count == col("value_count")),
            distinct_count,
        ),
        "mixed_types": when(
            variable_type.isin("numeric", "date"),
            1 - greatest("numeric_share", "date_share"),
        ),
    }
    checks = explode_rows(
        {
            "metric": name,
            "value": metric.cast("double"),
            "allowed": float(ALERT_LIMITS.get(name, 0)),
        }
        for name, metric in metrics.items()
    )
    stats_df = variables_df.join(
        distributions_df.select("column_name", "skewness"), "column_name", "left"
    )
    column_alerts_df = (
        stats_df.select("column_name", checks).filter("value > allowed").drop("allowed")
    )
    pair_alerts_df = associations_df.filter(
        F.abs("value") > ALERT_LIMITS["high_association"]
    ).withColumns({"detail": col("metric"), "metric": lit("high_association")})
    return union_results([column_alerts_df, pair_alerts_df])
