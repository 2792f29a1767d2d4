"""End-to-end warehouse builds in scratch storage. Most return the row count and revenue of each output table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.operators.joins import resolve_keys
from tillhouse.operators.runs import START
from tillhouse.operators.scd import current_rows
from tillhouse.operators.sets import union_with_labels
from tillhouse.plans.medallion import Warehouse, run_medallion
from tillhouse.queries.inputs import (
    incremental_inboxes,
    read_landing_archive,
    restore_landing_folder,
    scratch_target,
)
from tillhouse.sources.archive import restore_files
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.scratch import cleaning_up, pin, self_contained, new_temp_path


def medallion_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only valid sales and build four dimensions, a line-level fact table and two aggregates."""
    return _run_from_landing_files(spark, data_dir, "standard")


def medallion_nullify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set implausible values to null and build four dimensions, a transaction-level fact table and two aggregates."""
    return _run_from_landing_files(spark, data_dir, "nullify")


def medallion_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid measures and build two change logs, each transaction's latest state and two aggregates."""
    return _run_from_landing_files(spark, data_dir, "clamp")


def medallion_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records and build six dimensions, a line-level fact table and three aggregates."""
    return _run_from_landing_files(spark, data_dir, "lenient")


def medallion_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply eight drop rules and build five SCD2 dimensions, a transaction-level fact table and two reach aggregates."""
    return _run_from_landing_files(spark, data_dir, "strict")


def medallion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all rows with quality flags and build product history, current customers, facts and two aggregates."""
    return _run_from_landing_files(spark, data_dir, "flag")


def medallion_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two SCD2 dimensions, date and location dimensions, a fact table with surrogate keys and two aggregates."""
    return _run_from_landing_files(spark, data_dir, "keyed")


def medallion_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the standard warehouse after each of three runs: initial load, incremental load and no new data."""
    target, (initial, updated) = scratch_target(
        spark, "incremental"
    ), incremental_inboxes(data_dir)
    return _report_per_run(
        [run_medallion(spark, inbox, target) for inbox in (initial, updated, updated)]
    )


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the standard warehouse after loading the arrivals, then after a full refresh from the feed alone."""
    target = scratch_target(spark, "refresh")
    initial_run = run_medallion(
        spark, Inbox.of_tables(data_dir, "order_arrivals"), target
    )
    refresh_run = run_medallion(
        spark, Inbox.of_tables(data_dir, "order_feed"), target, full_refresh=True
    )
    return _report_per_run([initial_run, refresh_run])


def medallion_late_files(
    spark: SparkSession,
    data_dir: str,
    late_before: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the flag warehouse using processing time, so older files that arrive late supersede the stored data.

    Returns each fact with its customer's current state, its product's current category, and the run that set that
    category.
    """
    target, (listing_df, lines_df) = scratch_target(
        spark, "late_files"
    ), read_landing_archive(spark, data_dir)
    is_late = col("modified_at") < late_before
    with cleaning_up(spark):
        landing = restore_files(
            listing_df.filter(~is_late), lines_df, new_temp_path(spark, "landing")
        )
        first_run = run_medallion(spark, landing, target, "flag", ingested_at="load")
        first_run_cutoff = first_run.load_time()
        landing = restore_files(listing_df.filter(is_late), lines_df, landing)
        warehouse = run_medallion(spark, landing, target, "flag", ingested_at="load")

    customers_df = warehouse.published("dim_customer").selectExpr(
        "customer_id", "state AS customer_state"
    )
    products_df = current_rows(warehouse.published("dim_product")).select(
        "product_id",
        col("product_category").alias("current_category"),
        when(col(START) < first_run_cutoff, 1).otherwise(2).alias("category_run_no"),
    )
    lookups = [(customers_df, ["customer_id"]), (products_df, ["product_id"])]
    return resolve_keys(warehouse.published("fact_sales"), lookups, "left").select(
        *("transaction_id", "customer_id", "product_id", "order_date", "ship_date"),
        *(
            "quantity",
            "unit_price",
            "discount_pct",
            "net_amount",
            "payment_type",
            "order_status",
            "city",
            "state",
        ),
        *(
            "is_valid_amount",
            "is_valid_age",
            "customer_state",
            "current_category",
            "category_run_no",
        ),
    )


@self_contained
def gold_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nullify warehouse's published columns with their type, row count and null count for each of two runs."""
    target = scratch_target(spark, "dictionary")
    runs = (
        run_medallion(spark, inbox, target, "nullify")
        for inbox in incremental_inboxes(data_dir)
    )
    return union_with_labels(
        {
            run_no: pin(run.data_dictionary())
            for run_no, run in enumerate(runs, start=1)
        },
        "run_no",
    )


def _run_from_landing_files(
    spark: SparkSession, data_dir: str, design: str
) -> DataFrame:
    with cleaning_up(spark):
        warehouse = run_medallion(
            spark,
            restore_landing_folder(spark, data_dir),
            scratch_target(spark, design),
            design,
        )
    return warehouse.report().drop("table_kind")


def _report_per_run(runs: Sequence[Warehouse]) -> DataFrame:
    reports_df = union_with_labels(
        {run_no: run.report() for run_no, run in enumerate(runs, start=1)}, "run_no"
    )
    return reports_df.select(
        "run_no", "table_name", "row_count", col("net_total").cast("decimal(38,2)")
    )
