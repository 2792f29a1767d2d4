"""Dimension queries: current state (SCD Type 1), history (SCD Type 2) and merges into stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillhouse.operators.merge import merge_versions
from tillhouse.operators.runs import END
from tillhouse.operators.scd import as_of, scd1, scd2
from tillhouse.plans.calendar import observed_calendar
from tillhouse.plans.designs import clamp, keyed, lenient, nullify, standard, strict
from tillhouse.queries.inputs import read_arrivals, silver
from tillhouse.sources.scratch import cleaning_up, new_scratch_path, self_contained
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.tables import read_table
from tillhouse.streaming.flows import FirstSeenFlow


def dim_customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age, gender and age band as of their latest order."""
    return standard.CUSTOMERS.build(silver(spark, data_dir, standard.POLICY))


def dim_product_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, price and date of each product's latest sale."""
    return nullify.PRODUCTS.build(silver(spark, data_dir, nullify.POLICY))


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension with surrogate keys, tracking age, gender, city and state."""
    return keyed.CUSTOMERS.build(silver(spark, data_dir, keyed.POLICY))


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension with surrogate keys, tracking category."""
    return keyed.PRODUCTS.build(silver(spark, data_dir, keyed.POLICY))


def dim_customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer change in load order, including multiple changes within one load."""
    return clamp.customer_change_log(silver(spark, data_dir, clamp.POLICY))


def dim_product_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product category or price change in load order, including multiple changes within one load."""
    return clamp.product_price_log(silver(spark, data_dir, clamp.POLICY))


def dim_customer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of customer locations, with the latest age and gender within each version."""
    return lenient.CUSTOMER_MOVES.build(silver(spark, data_dir, lenient.POLICY))


def user_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's event type history, applying the same SCD Type 2 logic to a feed unrelated to orders."""
    events = read_table(spark, data_dir, "events").dropna(subset="ts")
    return scd2(events, ["user_id"], "ts", ["event_type"], tie_break=["event_id"])


def merge_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's latest update into the history, write it, and return each row with its merge action."""
    updates = scd1(
        keyed.POLICY.silver(read_arrivals(spark, data_dir)),
        ["customer_id"],
        ["order_date", "row_hash"],
    )
    history = read_table(spark, data_dir, "customer_versions")
    merged_table = StoredTable(spark, new_scratch_path(spark, "dim_customer"))
    with cleaning_up(spark):
        merged_table.replace(
            merge_versions(
                history,
                updates,
                ["customer_id"],
                keyed.CUSTOMER_ATTRIBUTES,
                "order_date",
                "customer_key",
            )
        )
    stored_key = when(col("action") != "inserted", col("customer_key")).alias(
        "stored_key"
    )
    return merged_table.read().select(
        "customer_key", stored_key, *history.drop("customer_key").columns, "action"
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2024, 6, 1)
) -> DataFrame:
    """Return the stored customer versions valid on ``as_of_date``, with an ``is_current`` flag."""
    return as_of(
        read_table(spark, data_dir, "customer_versions"), as_of_date
    ).withColumn("is_current", isnull(END))


def dim_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location with its region and first sale."""
    return _build_first_seen_dimension(
        nullify.LOCATIONS, silver(spark, data_dir, nullify.POLICY)
    )


def dim_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type with its group and first sale."""
    return _build_first_seen_dimension(
        nullify.PAYMENT_TYPES, silver(spark, data_dir, nullify.POLICY)
    )


@self_contained
def dim_location_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to locations, ordered by state and city."""
    return keyed.numbered_locations(silver(spark, data_dir, keyed.POLICY))


def dim_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product category, valid from the date of its first sale."""
    return standard.CATEGORIES.build(silver(spark, data_dir, standard.POLICY))


def dim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each order status's lineage. There are few keys, each with many versions."""
    return strict.ORDER_STATUSES.build(silver(spark, data_dir, strict.POLICY))


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order and ship dates with their calendar attributes."""
    return observed_calendar(silver(spark, data_dir, lenient.POLICY))


def _build_first_seen_dimension(
    dimension: FirstSeenFlow, sales: DataFrame
) -> DataFrame:
    return dimension.build(sales).selectExpr(*dimension.shown)
