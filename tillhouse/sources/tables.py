"""The retailer's input tables, each stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feed import FEED_SCHEMA

SCHEMAS = {
    "order_feed": FEED_SCHEMA,
    "order_arrivals": FEED_SCHEMA,
    "landing_files": "file_name string, modified_at timestamp, size_bytes bigint",
    "landing_lines": "file_name string, line_no bigint, line_text string",
    "customer_versions": (
        "customer_key bigint, customer_id string, customer_age int, gender string, city string, state string,"
        " start_at date, end_at date"
    ),
    "product_versions": "product_key bigint, product_id string, product_category string, start_at date, end_at date",
    "ship_locations": "location_key bigint, city string, state string",
    "posted_orders": (
        "transaction_id bigint, customer_key bigint, product_key bigint, location_key bigint, order_date date,"
        " ship_date date, quantity int, unit_price decimal(10,2), discount_pct decimal(5,2), payment_type string,"
        " order_status string"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
