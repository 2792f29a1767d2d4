"""Warehouse design that drops any row failing validation and keeps SCD Type 2 history for all five dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    initcap,
    trim,
    upper,
    when,
    zeroifnull,
)

from tillhouse.feed import LINEAGE_FIELDS, RAW_FIELDS
from tillhouse.functions.cleansing import clean_text
from tillhouse.functions.keys import composite_key
from tillhouse.functions.money import line_amounts, total, unrounded_mean
from tillhouse.operators.expectations import Expectation
from tillhouse.operators.joins import resolve_keys
from tillhouse.plans.design import Design, GoldTable, View
from tillhouse.plans.policy import (
    HIGH_PRECISION_DISCOUNT_TYPE,
    PROVENANCE,
    CleaningPolicy,
    gender_label,
    order_sequence,
    parse_fields,
)
from tillhouse.sources.landing import ColumnLayout
from tillhouse.streaming.flows import History, ScdType1Flow

UNKNOWN = "Unknown"

_AMOUNTS = ("gross_amount", "discount_amount", "net_amount")


def clean(bronze: DataFrame) -> DataFrame:
    """Convert text to title case, including acronyms, and add a sequence timestamp within each row's order date."""
    title_case_cols = ("product_category", "city", "payment_type", "order_status")
    cleaned = parse_fields(bronze).withColumns(
        {
            "customer_id": clean_text("customer_id"),
            "product_id": clean_text("product_id"),
            "gender": coalesce(
                gender_label("Male", "Female", None),
                clean_text("gender", initcap, UNKNOWN),
            ),
            **{name: clean_text(name, initcap, UNKNOWN) for name in title_case_cols},
            "state": clean_text("state", upper, UNKNOWN),
            "discount_pct": zeroifnull("discount_pct").cast(
                HIGH_PRECISION_DISCOUNT_TYPE
            ),
            "sequence_at": order_sequence(),
        }
    )
    # Blank and null city or state values both display as "Unknown", but produce different location keys.
    key_parts = [
        when(trim(f"raw_{name}") == "", "").otherwise(col(name))
        for name in ("city", "state")
    ]
    amounts = line_amounts("quantity", "unit_price", "discount_pct").rounded_to(
        "decimal(38,6)"
    )
    return cleaned.withColumns(
        {
            "location_key": composite_key(key_parts, "sha256"),
            **dict(zip(_AMOUNTS, amounts)),
        }
    )


POLICY = CleaningPolicy(
    name="strict",
    clean=clean,
    rules=(
        *(
            Expectation(f"valid_{name}", f"{name}_id IS NOT NULL")
            for name in ("transaction", "customer", "product")
        ),
        Expectation("valid_order_date", "order_date IS NOT NULL"),
        Expectation("valid_quantity", "quantity > 0"),
        Expectation("valid_unit_price", "unit_price >= 0"),
        Expectation("valid_discount", "discount_pct BETWEEN 0 AND 100"),
        Expectation(
            "valid_age",
            "customer_age BETWEEN 0 AND 120 OR coalesce(trim(raw_customer_age), '') = ''",
        ),
    ),
    columns=(*RAW_FIELDS, *_AMOUNTS, "location_key", "sequence_at", *PROVENANCE),
)


def _history(key: str, attributes: Sequence[str] = ()) -> History:
    """Create an SCD Type 2 flow that also tracks lineage, so each version records its source file and load."""
    return History(
        keys=[key],
        sequence_by="sequence_at",
        tracked=[*attributes, *LINEAGE_FIELDS],
        tie_break=["row_hash", *LINEAGE_FIELDS],
    )


CUSTOMERS = _history("customer_id", ["customer_age", "gender"])
PRODUCTS = _history("product_id", ["product_category"])
LOCATIONS = _history("location_key", ["city", "state"])
PAYMENT_TYPES = _history("payment_type")
ORDER_STATUSES = _history("order_status")
SALES = ScdType1Flow(
    keys=["transaction_id"],
    sequence_by=["sequence_at", "row_hash", *LINEAGE_FIELDS],
    columns=(
        *("order_date", "ship_date", "ingestion_date", "sequence_at"),
        *("customer_id", "product_id", "location_key", "payment_type", "order_status"),
        *("quantity", "unit_price", "discount_pct"),
        *_AMOUNTS,
        *LINEAGE_FIELDS,
    ),
)


def _reach_and_revenue() -> list[Column]:
    return [
        count("*").alias("transaction_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("product_id").alias("product_count"),
        F.sum("quantity").alias("units_sold"),
        total("gross_amount", 6).alias("gross_sales_amount"),
        total("discount_amount", 6).alias("discount_amount"),
        total("net_amount", 6).alias("net_sales_amount"),
    ]


def daily_status_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales and distinct customer and product counts by day and order status."""
    avg_amount = unrounded_mean("net_amount").alias("average_transaction_amount")
    return sales.groupBy("order_date", "order_status").agg(
        *_reach_and_revenue(), avg_amount
    )


def category_state_reach(
    sales: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate sales and distinct customer and product counts by category, state, payment type and order status.

    Category and state come from the current product and location dimension rows.
    """
    lookups = [
        (locations.select("location_key", "state"), ["location_key"]),
        (products.select("product_id", "product_category"), ["product_id"]),
    ]
    return (
        resolve_keys(sales, lookups, "left")
        .groupBy("product_category", "state", "payment_type", "order_status")
        .agg(*_reach_and_revenue())
    )


DESIGN = Design(
    layout=ColumnLayout(),
    policy=POLICY,
    stages=(
        (
            GoldTable(
                "dim_customer", CUSTOMERS, "History of each customer's age and gender"
            ),
            GoldTable("dim_product", PRODUCTS, "History of each product's category"),
            GoldTable("dim_location", LOCATIONS, "History of each destination"),
            GoldTable(
                "dim_payment_type",
                PAYMENT_TYPES,
                "History of the files that used each payment type",
            ),
            GoldTable(
                "dim_order_status",
                ORDER_STATUSES,
                "History of the files that used each order status",
            ),
            GoldTable(
                "fact_sales",
                SALES,
                "Each transaction's last row in content order",
                "net_amount",
            ),
        ),
        (
            GoldTable(
                "daily_status_sales",
                View(daily_status_sales, ["fact_sales"]),
                "Sales and reach by day and order status",
                "net_sales_amount",
            ),
            GoldTable(
                "category_state_reach",
                View(
                    category_state_reach, ["fact_sales", "dim_product", "dim_location"]
                ),
                "Sales and reach by category, state, payment type and status",
                "net_sales_amount",
            ),
        ),
    ),
)
