"""Data quality audits of the raw feed and the stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.feed import ID_FIELDS
from tillhouse.operators import audits
from tillhouse.operators.scd import current_rows
from tillhouse.operators.sets import union_with_labels
from tillhouse.plans import checks
from tillhouse.plans.designs import DESIGNS, keyed
from tillhouse.plans.policy import trim_text
from tillhouse.plans.star import Star
from tillhouse.queries.inputs import read_feed, silver
from tillhouse.sources.scratch import pin, self_contained

# Dimensions that could be built from the feed, mapped to their natural keys.
CANDIDATE_DIMENSIONS = {
    "customer": ["customer_id"],
    "product": ["product_id"],
    "location": ["city", "state"],
    "category": ["product_category"],
}


def policy_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rows and revenue that each of the seven cleaning policies retains from the same feed."""
    return checks.pass_rates(
        read_feed(spark, data_dir), [design.policy for design in DESIGNS.values()]
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in the raw feed, the stored fact table and the current dimension rows."""
    star = Star.read(spark, data_dir)
    tables = {
        "order_feed": (read_feed(spark, data_dir), ["transaction_id"]),
        "posted_orders": (star.facts, ["transaction_id"]),
        "customer_versions": (current_rows(star.customers), ["customer_id"]),
        "product_versions": (current_rows(star.products), ["product_id"]),
    }
    return union_with_labels(
        {name: audits.key_uniqueness(*table) for name, table in tables.items()},
        "table_name",
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the three ID columns before and after cleaning."""
    layers = {
        "bronze": read_feed(spark, data_dir),
        "silver": silver(spark, data_dir, keyed.POLICY),
    }
    return union_with_labels(
        {layer: audits.null_audit(df, ID_FIELDS) for layer, df in layers.items()},
        "layer",
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored facts whose foreign keys are null, are unmatched or reference a closed dimension version."""
    star = Star.read(spark, data_dir)
    results = {
        name: audits.orphan_audit(star.facts, dim_df, f"{name}_key")
        for name, dim_df in star.dimensions
    }
    return union_with_labels(results, "dimension")


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and products with multiple stored versions, ranked by version count."""
    results = {
        name: audits.version_counts(
            history_df.withColumnRenamed(f"{name}_id", "business_id"), ["business_id"]
        )
        for name, history_df in Star.read(spark, data_dir).histories
    }
    return union_with_labels(results, "dimension")


def scd_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored SCD2 tables for gaps, overlaps, empty intervals and IDs without exactly one open version."""
    return checks.history_integrity(Star.read(spark, data_dir))


@self_contained
def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order counts and revenue in the keyed fact table and its two aggregates against silver."""
    star = keyed.build_star(silver(spark, data_dir, keyed.POLICY))
    sales_df = pin(
        star.sales.select("customer_id", "product_id", "order_date", *keyed.MEASURES)
    )
    daily_sales_df = keyed.daily_category_sales(sales_df, star.products)
    lifetime_value_df = keyed.customer_lifetime_value(sales_df, star.customers)
    tables = {
        "silver_keyed": (star.silver, lit(1), "net_amount"),
        "fact_keyed": (sales_df, lit(1), "net_amount"),
        "daily_category_sales": (
            daily_sales_df,
            col("transaction_count"),
            "total_net_sales",
        ),
        "customer_lifetime_value": (
            lifetime_value_df,
            col("total_transactions"),
            "lifetime_value",
        ),
    }
    return checks.reconcile_totals(tables, against="silver_keyed")


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five release quality gates against the feed and the stored star schema."""
    return checks.evaluate_quality_gates(
        read_feed(spark, data_dir), keyed.POLICY, Star.read(spark, data_dir)
    )


def defect_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows affected by each known defect type."""
    return checks.count_defects(read_feed(spark, data_dir))


def dimension_sizing(
    spark: SparkSession, data_dir: str, max_history_keys: int = 1000
) -> DataFrame:
    """Report each candidate dimension's cardinality and whether it is small enough for SCD2 history."""
    return audits.dimension_sizing(
        trim_text(read_feed(spark, data_dir)), CANDIDATE_DIMENSIONS, max_history_keys
    )
