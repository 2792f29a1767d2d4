"""Data quality checks for the order feed and the warehouse built from it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from tillhouse.feed import ID_FIELDS
from tillhouse.functions.columns import explode_rows, all_not_null
from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import percentage, ratio, total
from tillhouse.operators.audits import scd_integrity
from tillhouse.operators.expectations import passes_drop_rules
from tillhouse.operators.joins import resolve_keys
from tillhouse.operators.sets import union_with_labels, union_results
from tillhouse.plans.policy import (
    PERCENT_RANGE,
    VALID_AGE_RANGE,
    CleaningPolicy,
    cast_feed,
)
from tillhouse.plans.star import Star
from tillhouse.sources.scratch import pin

# Quality gates for a release, as metric name -> (comparison operator, threshold).
QUALITY_THRESHOLDS = {
    "record_count": (">", 0.0),
    "invalid_pct": ("<", 10.0),
    "critical_null_pct": ("<", 1.0),
    "orphan_facts": ("=", 0.0),
    "scd_intact_pct": ("=", 100.0),
}


def pass_rates(bronze: DataFrame, policies: Sequence[CleaningPolicy]) -> DataFrame:
    """Compute each policy's passing row count, pass rate and net revenue on the same feed.

    Each policy runs its own scan of the few columns it validates. Evaluating all seven in one scan would generate a
    method too large for the JVM to compile.
    """

    def summarize_policy(policy: CleaningPolicy) -> DataFrame:
        net_total = total(policy.net_column, 6).alias("net_total")
        return policy.silver(bronze).agg(count("*").alias("silver_count"), net_total)

    summaries = union_with_labels(
        {policy.name: summarize_policy(policy) for policy in policies}, "policy"
    )
    return summaries.withColumn("bronze_count", bronze.agg(count("*")).scalar()).select(
        "policy",
        "bronze_count",
        "silver_count",
        percentage(col("silver_count"), col("bronze_count")).alias("pass_rate_pct"),
        "net_total",
    )


def count_defects(bronze: DataFrame) -> DataFrame:
    """Count the rows with each known defect. A row may have several, and nulls never count as out of range."""
    defects = {
        "null_age": isnull("customer_age"),
        "null_gender": isnull("gender"),
        "null_price": isnull("unit_price"),
        "null_discount": isnull("discount_pct"),
        "null_payment": isnull("payment_type"),
        "bad_age": ~col("customer_age").between(*VALID_AGE_RANGE),
        "bad_quantity": col("quantity") <= 0,
        "bad_price": col("unit_price") <= 0,
        "bad_discount": ~col("discount_pct").between(*PERCENT_RANGE),
        "short_gender": col("gender").isin("M", "F"),
        "ship_before_order": col("ship_date") < col("order_date"),
        "future_order": col("order_date") > utc_date("ingested_at"),
    }
    typed = cast_feed(bronze)
    # Count duplicates separately so that the distinct count shuffles only the IDs.
    duplicate_count = typed.agg(
        count("transaction_id") - count_distinct("transaction_id")
    ).scalar()
    count_exprs = [
        count_if(condition).alias(name) for name, condition in defects.items()
    ]
    counts = typed.agg(count("*").alias("all_rows"), *count_exprs)
    return counts.withColumn("duplicate_id", duplicate_count).select(
        explode_rows(
            {
                "defect": name,
                "row_count": col(name),
                "row_share": ratio(col(name), col("all_rows")),
            }
            for name in ("duplicate_id", *defects)
        )
    )


def reconcile_totals(
    tables: Mapping[str, tuple[DataFrame, Column, str]], against: str
) -> DataFrame:
    """Reconcile each table's order count and net revenue with those of the table named by ``against``.

    Each entry holds a DataFrame, an expression for the number of orders per row, and the net revenue column name.
    """

    def compute_totals(
        df: DataFrame, orders_per_row: Column, net_column: str
    ) -> DataFrame:
        return df.agg(
            zeroifnull(F.sum(orders_per_row)).alias("order_count"),
            zeroifnull(total(net_column, 6)).alias("net_total"),
        )

    actual = pin(
        union_with_labels(
            {name: compute_totals(*table) for name, table in tables.items()},
            "table_name",
        )
    )
    expected = (
        actual.filter(col("table_name") == against)
        .select(struct("order_count", "net_total"))
        .scalar()
    )
    return actual.withColumn("expected", expected).select(
        *actual.columns,
        (col("net_total") - col("expected.net_total")).alias("net_difference"),
        (struct("order_count", "net_total") == col("expected")).alias("matches_silver"),
    )


def evaluate_quality_gates(
    bronze: DataFrame, policy: CleaningPolicy, star: Star
) -> DataFrame:
    """Check a feed and a stored star schema against :data:`QUALITY_THRESHOLDS`. A null metric fails its gate."""
    is_valid, row_count = col("kept"), count("*")
    row_flags = policy.clean(bronze).select(
        passes_drop_rules(policy.rules).alias("kept"),
        all_not_null(ID_FIELDS).alias("has_ids"),
    )
    feed_metrics = row_flags.agg(
        row_count.cast("double").alias("record_count"),
        ratio(count_if(~is_valid) * 100, row_count).alias("invalid_pct"),
        ratio(count_if(is_valid & ~col("has_ids")) * 100, count_if(is_valid)).alias(
            "critical_null_pct"
        ),
    )

    lookups = [
        (df.select(f"{name}_key", lit(True).alias(name)), [f"{name}_key"])
        for name, df in star.dimensions
    ]
    orphan_count = count_if(~all_not_null(name for name, _ in star.dimensions))
    fact_metrics = resolve_keys(star.facts, lookups, "left").agg(
        orphan_count.cast("double").alias("orphan_facts")
    )

    intact_pct = ratio(F.sum("sound_ids") * 100, F.sum("id_count"))
    scd_metrics = history_integrity(star).agg(intact_pct.alias("scd_intact_pct"))

    def evaluate_gate(gate: str) -> dict[str, object]:
        comparison, threshold = QUALITY_THRESHOLDS[gate]
        passed = expr(f"({gate} {comparison} {threshold}) IS TRUE")
        return {
            "gate": gate,
            "observed": col(gate),
            "threshold": threshold,
            "passed": passed,
        }

    return union_results(
        df.select(explode_rows(map(evaluate_gate, df.columns)))
        for df in (feed_metrics, fact_metrics, scd_metrics)
    )


def history_integrity(star: Star) -> DataFrame:
    """Report integrity violations for each SCD Type 2 dimension in the star schema."""
    audits = {
        name: scd_integrity(df, [f"{name}_id"], f"{name}_key")
        for name, df in star.histories
    }
    return union_with_labels(audits, "dimension")
