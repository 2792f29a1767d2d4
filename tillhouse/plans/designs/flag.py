"""Warehouse design that flags invalid rows instead of dropping them. Aggregates include flagged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, upper, zeroifnull

from tillhouse.feed import RAW_FIELDS
from tillhouse.functions.cleansing import Bands, null_outside
from tillhouse.functions.columns import ColumnOrName, is_true, all_not_null
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import line_amounts, rounded_quotient, total
from tillhouse.operators.expectations import Expectation
from tillhouse.operators.joins import join_aggregated_facts
from tillhouse.operators.ranking import group_by_hashed_key
from tillhouse.plans.design import Design, GoldTable, View
from tillhouse.plans.measures import CANCELLED, DELIVERED, RETURNED, outcome_counts
from tillhouse.plans.policy import (
    PROVENANCE,
    CleaningPolicy,
    gender_label,
    parse_fields,
)
from tillhouse.sources.landing import ColumnLayout
from tillhouse.streaming.flows import History, ScdType1Flow

VALID_AGE = (0, 110)
# Age bracket labels mapped to their inclusive lower bounds.
AGE_BRACKETS = Bands({"Under 25": 0, "25-39": 25, "40-59": 40, "60+": 60})

_FLAGS = ("is_valid_amount", "is_valid_age", "has_data_quality_issue")
_OUTCOMES = ("cancelled_orders", "returned_orders", "delivered_orders")


def clean(bronze: DataFrame) -> DataFrame:
    """Parse raw fields and add data quality flags. A zero price or null quantity counts as a valid amount."""
    valid_amount = is_true(col("unit_price") >= 0) & ~is_true(col("quantity") <= 0)
    valid_age = is_true(col("customer_age").between(*VALID_AGE))
    amounts = line_amounts(
        "quantity", "unit_price", zeroifnull("discount_pct")
    ).rounded_to("decimal(24,2)")
    return parse_fields(bronze, "decimal(10,2)", "decimal(5,2)").withColumns(
        {
            "gender": gender_label("M", "F", "Unknown"),
            "city": trim("city"),
            "state": upper(trim("state")),
            "net_amount": amounts.net,
            "is_valid_amount": valid_amount,
            "is_valid_age": valid_age,
            "has_data_quality_issue": ~(
                valid_amount & valid_age & all_not_null(["customer_id", "product_id"])
            ),
        }
    )


POLICY = CleaningPolicy(
    name="flag",
    clean=clean,
    rules=(
        Expectation("valid_amount", "is_valid_amount", "warn"),
        Expectation("valid_age", "is_valid_age", "warn"),
        Expectation("no_quality_issue", "NOT has_data_quality_issue", "warn"),
    ),
    columns=(*RAW_FIELDS, "net_amount", *_FLAGS, *PROVENANCE),
)

PRODUCTS = History(
    keys=["product_id"],
    sequence_by="ingested_at",
    tracked=["product_category"],
    tie_break=["row_hash"],
    cluster_by=["product_id"],
)
CUSTOMERS = ScdType1Flow(
    prepare=lambda silver: silver.withColumn(
        "customer_age", null_outside("customer_age", *VALID_AGE)
    ),
    keys=["customer_id"],
    sequence_by=["ingested_at", "row_hash"],
    columns=["customer_age", "gender", "city", "state"],
    cluster_by=["customer_id"],
)
SALES = ScdType1Flow(
    keys=["transaction_id"],
    sequence_by=["ingested_at", "row_hash"],
    columns=(
        *(
            "order_date",
            "ship_date",
            "ingestion_date",
            "customer_id",
            "product_id",
            "payment_type",
            "order_status",
        ),
        *("city", "state", "quantity", "unit_price", "discount_pct", "net_amount"),
        *_FLAGS,
    ),
    cluster_by=["order_date"],
)


def category_monthly_outcomes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate monthly revenue and order outcomes by current product category.

    Sales are pre-aggregated by product and month so that high-volume products do not skew the join.
    """
    product_totals = sales.groupBy(
        "product_id", month_start("order_date").alias("order_month")
    ).agg(
        count("*").alias("orders"),
        count("discount_pct").alias("discounts"),
        *(
            F.sum(name).alias(name)
            for name in ("quantity", "net_amount", "discount_pct")
        ),
        *outcome_counts(CANCELLED, RETURNED, DELIVERED),
    )
    return (
        join_aggregated_facts(
            product_totals, products, ["product_id"], ["product_category"]
        )
        .groupBy("order_month", "product_category")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            total("net_amount", 2).alias("total_revenue"),
            rounded_quotient(F.sum("discount_pct"), F.sum("discounts"), 9, 2).alias(
                "avg_discount_pct"
            ),
            *(F.sum(name).alias(name) for name in _OUTCOMES),
        )
    )


def customer_segment_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customer counts, revenue and returns by the customer's current gender, age bracket and state."""
    segment_cols = [
        "gender",
        AGE_BRACKETS.label("customer_age").alias("age_bracket"),
        "state",
    ]
    return _sales_by_profile(sales, customers, segment_cols).drop(
        "cancelled_orders", "delivered_orders"
    )


def geo_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customer counts, revenue and order outcomes by the customer's current state and city."""
    return _sales_by_profile(sales, customers, ["state", "city"])


def _sales_by_profile(
    sales: DataFrame, customers: DataFrame, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Aggregate sales by the given customer attributes.

    Sales are pre-aggregated by customer, which makes the join one-to-one and avoids a distinct count.
    """
    customer_totals = group_by_hashed_key(sales, ["customer_id"]).agg(
        count("*").alias("orders"),
        F.sum("net_amount").alias("net"),
        count("net_amount").alias("priced_orders"),
        *outcome_counts(CANCELLED, RETURNED, DELIVERED),
    )
    return (
        join_aggregated_facts(
            customer_totals, customers, ["customer_id"], CUSTOMERS.columns
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("distinct_customers"),
            total("net", 2).alias("total_revenue"),
            rounded_quotient(F.sum("net"), F.sum("priced_orders"), 24, 2).alias(
                "avg_order_value"
            ),
            *(F.sum(name).alias(name) for name in _OUTCOMES),
        )
    )


DESIGN = Design(
    layout=ColumnLayout(evolve=True),
    policy=POLICY,
    cluster_silver_by=["order_date"],
    stages=(
        (
            GoldTable(
                "dim_product",
                PRODUCTS,
                "History of each product's category, load by load",
            ),
            GoldTable(
                "dim_customer", CUSTOMERS, "Each customer as most recently loaded"
            ),
            GoldTable(
                "fact_sales",
                SALES,
                "Each transaction as most recently loaded, with its flags",
                "net_amount",
            ),
        ),
        (
            GoldTable(
                "category_monthly_outcomes",
                View(category_monthly_outcomes, ["fact_sales", "dim_product"]),
                "Revenue and order outcomes by month and current category",
                "total_revenue",
            ),
            GoldTable(
                "customer_segment_sales",
                View(customer_segment_sales, ["fact_sales", "dim_customer"]),
                "Reach, revenue and returns by gender, age bracket and state",
                "total_revenue",
            ),
        ),
    ),
)
