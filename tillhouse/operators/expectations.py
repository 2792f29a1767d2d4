"""Row-level data quality rules and violation handling. A rule that evaluates to null counts as a violation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    raise_error,
    spark_partition_id,
    when,
)

from tillhouse.functions.columns import (
    all_of,
    explode_rows,
    is_true,
    unique_column_name,
)


@dataclass(frozen=True, eq=False)
class Expectation:
    """A named row condition, given as a SQL string or Column. Failing rows are either dropped or only counted."""

    name: str
    condition: str | Column
    action: Literal["drop", "warn"] = "drop"

    def holds(self) -> Column:
        """Return a non-null boolean column indicating whether each row meets the condition."""
        return is_true(
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )


def passes_drop_rules(rules: Sequence[Expectation]) -> Column:
    """Return a boolean column indicating whether each row passes every drop rule."""
    return all_of(rule.holds() for rule in rules if rule.action == "drop")


def expect_or_drop(
    df: DataFrame, rules: Sequence[Expectation], push_down: bool = True
) -> DataFrame:
    """Keep the rows that pass every drop rule.

    Predicate pushdown inlines the expressions of the columns a filter reads, so they are evaluated twice. Disable
    ``push_down`` when they are expensive: each row is then exploded into one or zero rows at this point in the plan.
    This also blocks pushdown of later filters, so apply any that should reach the scan first.
    """
    if push_down or not any(rule.action == "drop" for rule in rules):
        return df.filter(passes_drop_rules(rules))
    # Spark does not push filters past a non-deterministic expression, so later filters cannot fail on a dropped row.
    marker_column = unique_column_name(df, "_kept")
    pushdown_barrier = array(spark_partition_id())
    return df.withColumn(
        marker_column, explode(when(passes_drop_rules(rules), pushdown_barrier))
    ).drop(marker_column)


def expect_warn(
    df: DataFrame, rules: Sequence[Expectation], observation: Observation | str
) -> DataFrame:
    """Keep every row and record each rule's violation count as an observed metric, without an extra scan.

    Pass an ``Observation`` for a batch query, or a metric name for streaming progress reports. The counts are for
    monitoring only, as a retried stage may double-count. Use :func:`expectation_report` for counts to be persisted.
    """
    return df.observe(
        observation, *(count_if(~rule.holds()).alias(rule.name) for rule in rules)
    )


def quarantine(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return the rows rejected by :func:`expect_or_drop`, with their failed drop rules listed in ``broken_rules``."""
    failed_rules = [
        when(~rule.holds(), rule.name) for rule in rules if rule.action == "drop"
    ]
    return df.filter(~passes_drop_rules(rules)).withColumn(
        "broken_rules", concat_ws(",", *failed_rules)
    )


def expectation_report(
    df: DataFrame, rules: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Count passed and failed rows per rule and ``by`` group in a single aggregation."""
    pass_counts = [
        count_if(rule.holds()).alias(f"_passed_{index}")
        for index, rule in enumerate(rules)
    ]
    counts = df.groupBy(*by).agg(count("*").alias("_rows"), *pass_counts)
    per_rule = explode_rows(
        {
            "rule_name": rule.name,
            "action": rule.action,
            "passed_rows": col(f"_passed_{index}"),
            "failed_rows": col("_rows") - col(f"_passed_{index}"),
        }
        for index, rule in enumerate(rules)
    )
    return counts.select(*by, per_rule)


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail any job that encounters a null in one of the columns. Parquet itself does not enforce NOT NULL."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in columns
        }
    )
