"""Warehouse design that replaces invalid values with nulls and deduplicates the fact table by transaction ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    datediff,
    lit,
    month,
    struct,
    year,
    zeroifnull,
)

from tillhouse.feed import RAW_FIELDS
from tillhouse.functions.cleansing import (
    Bands,
    default_outside,
    normalize_codes,
    null_outside,
)
from tillhouse.functions.dates import null_if_before_start
from tillhouse.functions.money import (
    line_amounts,
    percentage,
    rounded_mean,
    rounded_quotient,
    total,
)
from tillhouse.operators.expectations import Expectation
from tillhouse.operators.joins import join_aggregated_facts
from tillhouse.operators.runs import END, START
from tillhouse.plans.design import Design, GoldTable, View
from tillhouse.plans.measures import CANCELLED, DELIVERED, RETURNED, outcome_counts
from tillhouse.plans.policy import (
    PERCENT_RANGE,
    PROVENANCE,
    CleaningPolicy,
    gender_label,
    parse_fields,
    trim_text,
)
from tillhouse.sources.landing import ColumnLayout
from tillhouse.streaming.flows import FirstSeenFlow, ScdType1Flow

ADULT_AGE = (18, 95)
# Age band labels mapped to their inclusive lower bounds.
AGE_BANDS = Bands({"18-24": 18, "25-34": 25, "35-49": 35, "50-64": 50, "65+": 65})
# Sales regions and their states.
REGIONS = {
    "West": ("CA", "AZ"),
    "South": ("TX",),
    "Midwest": ("IL",),
    "Northeast": ("NY", "PA"),
}
# Payment groups and their payment types.
PAYMENT_GROUPS = {"Digital": ("Card", "UPI", "Crypto"), "Cash on Delivery": ("COD",)}

_CLUSTER_BY = ("order_date", "product_category")


def clean(bronze: DataFrame) -> DataFrame:
    """Parse raw fields, replace invalid values with nulls and derive measures.

    Discount and net amounts are rounded separately, so their sum may exceed the gross amount by one cent.
    """
    cleaned = trim_text(
        parse_fields(bronze, "decimal(12,2)", "decimal(5,2)")
    ).withColumns(
        {
            "ship_date": null_if_before_start("order_date", "ship_date"),
            "customer_age": null_outside("customer_age", *ADULT_AGE),
            "gender": gender_label("M", "F", None),
            "discount_pct": default_outside(
                "discount_pct", *PERCENT_RANGE, if_null=0, if_invalid=None
            ).cast("decimal(5,2)"),
            "payment_type": coalesce("payment_type", lit("Unknown")),
        }
    )
    amounts = line_amounts(
        "quantity", "unit_price", zeroifnull("discount_pct")
    ).rounded_to("decimal(14,2)")
    return cleaned.withColumns(
        {
            "gross_amount": amounts.gross,
            "discount_amount": amounts.discount,
            "net_amount": amounts.net,
            "days_to_ship": datediff("ship_date", "order_date"),
            "order_year": year("order_date"),
            "order_month": month("order_date"),
        }
    )


_DERIVED = (
    "gross_amount",
    "discount_amount",
    "net_amount",
    "days_to_ship",
    "order_year",
    "order_month",
)

POLICY = CleaningPolicy(
    name="nullify",
    clean=clean,
    rules=(
        Expectation("valid_transaction_id", "transaction_id IS NOT NULL"),
        Expectation("valid_order_date", "order_date IS NOT NULL"),
        Expectation("valid_customer_id", "customer_id != ''"),
        Expectation("valid_product_id", "product_id != ''"),
        Expectation("positive_quantity", "quantity > 0"),
        Expectation("positive_unit_price", "unit_price > 0"),
        Expectation(
            "plausible_age",
            "(customer_age BETWEEN {} AND {}) IS NOT FALSE".format(*ADULT_AGE),
            "warn",
        ),
        Expectation("known_gender", "gender IS NOT NULL", "warn"),
        Expectation(
            "valid_ship_sequence", "(ship_date < order_date) IS NOT TRUE", "warn"
        ),
    ),
    columns=(*RAW_FIELDS, *_DERIVED, *PROVENANCE),
)


def _with_sale_order(silver: DataFrame) -> DataFrame:
    return silver.withColumn("sale_order", struct("order_date", "transaction_id"))


def _with_region(silver: DataFrame) -> DataFrame:
    return _with_sale_order(silver).withColumn(
        "region", normalize_codes("state", REGIONS, "Other")
    )


def _with_payment_group(silver: DataFrame) -> DataFrame:
    payment_group = normalize_codes("payment_type", PAYMENT_GROUPS, "Unknown")
    return _with_sale_order(silver).withColumn("payment_group", payment_group)


CUSTOMERS = ScdType1Flow(
    prepare=lambda silver: silver.withColumnRenamed("order_date", "last_order_date"),
    keys=["customer_id"],
    sequence_by=["last_order_date", "transaction_id", "row_hash"],
    columns=["customer_age", "gender", "city", "state", "last_order_date"],
)
PRODUCTS = ScdType1Flow(
    prepare=lambda df: df.withColumnsRenamed(
        {"unit_price": "latest_unit_price", "order_date": "last_sold_date"}
    ),
    keys=["product_id"],
    sequence_by=["last_sold_date", "transaction_id", "row_hash"],
    columns=["product_category", "latest_unit_price", "last_sold_date"],
)
_SINCE_FIRST_SALE = (
    f"{START}.order_date AS valid_from",
    f"{START}.transaction_id AS first_transaction_id",
    f"{END}.order_date AS valid_to",
)
LOCATIONS = FirstSeenFlow(
    prepare=_with_region,
    keys=["city", "state"],
    sequence_by="sale_order",
    attributes=["region"],
    shown_as=["city", "state", "region", *_SINCE_FIRST_SALE],
)
PAYMENT_TYPES = FirstSeenFlow(
    prepare=_with_payment_group,
    keys=["payment_type"],
    sequence_by="sale_order",
    attributes=["payment_group"],
    shown_as=["payment_type", "payment_group", *_SINCE_FIRST_SALE],
)
SALES = ScdType1Flow(
    keys=["transaction_id"],
    sequence_by=["order_date", "row_hash"],
    columns=(
        *(
            "order_date",
            "ship_date",
            "customer_id",
            "product_id",
            "product_category",
            "city",
            "state",
        ),
        *("payment_type", "order_status", "quantity", "unit_price", "discount_pct"),
        *_DERIVED,
    ),
    cluster_by=_CLUSTER_BY,
)


def monthly_sales_outcomes(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, discounts, order outcomes and shipping time by month, category and state."""
    return sales.groupBy("order_year", "order_month", "product_category", "state").agg(
        count("*").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        total("gross_amount", 2).alias("gross_revenue"),
        total("discount_amount", 2).alias("total_discount"),
        total("net_amount", 2).alias("net_revenue"),
        rounded_mean("net_amount", 18, 2).alias("avg_order_value"),
        rounded_mean("discount_pct", 9, 2).alias("avg_discount_pct"),
        *outcome_counts(DELIVERED, CANCELLED, RETURNED),
        rounded_mean("days_to_ship", 12, 1).alias("avg_days_to_ship"),
    )


def customer_demographics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue, returns and cancellations by the sale's state and the customer's latest gender and age band.

    Sales are pre-aggregated by customer and state, which reduces the join input and avoids a distinct count.
    """
    customer_totals = sales.groupBy("customer_id", "state").agg(
        count("*").alias("orders"),
        F.sum("net_amount").alias("net"),
        count("net_amount").alias("priced_orders"),
        *outcome_counts(RETURNED, CANCELLED),
    )
    gender = coalesce("gender", lit("Unknown")).alias("gender")
    return (
        join_aggregated_facts(
            customer_totals,
            customers,
            ["customer_id"],
            ["customer_age", "gender"],
            "left",
        )
        .groupBy("state", gender, AGE_BANDS.label("customer_age").alias("age_band"))
        .agg(
            count("customer_id").alias("distinct_customers"),
            F.sum("orders").alias("total_orders"),
            total("net", 2).alias("net_revenue"),
            rounded_quotient(F.sum("net"), F.sum("priced_orders"), 18, 2).alias(
                "avg_order_value"
            ),
            percentage(F.sum("returned_orders"), F.sum("orders")).alias(
                "return_rate_pct"
            ),
            percentage(F.sum("cancelled_orders"), F.sum("orders")).alias(
                "cancellation_rate_pct"
            ),
        )
    )


DESIGN = Design(
    layout=ColumnLayout(evolve=True, rescue=True),
    policy=POLICY,
    cluster_silver_by=_CLUSTER_BY,
    stages=(
        (
            GoldTable(
                "dim_customer", CUSTOMERS, "Each customer as of their latest order"
            ),
            GoldTable("dim_product", PRODUCTS, "Each product as of its latest sale"),
            GoldTable(
                "dim_location",
                LOCATIONS,
                "Destinations and their regions, valid from their first sale",
            ),
            GoldTable(
                "dim_payment_type",
                PAYMENT_TYPES,
                "Payment types and their groups, valid from their first sale",
            ),
            GoldTable(
                "fact_sales",
                SALES,
                "Each transaction's row with the latest order date",
                "net_amount",
            ),
        ),
        (
            GoldTable(
                "monthly_sales_outcomes",
                View(monthly_sales_outcomes, ["fact_sales"]),
                "Revenue, outcomes and shipping time by month, category and state",
                "net_revenue",
            ),
            GoldTable(
                "customer_demographics",
                View(customer_demographics, ["fact_sales", "dim_customer"]),
                "Spend, returns and cancellations by state, gender and age band",
                "net_revenue",
            ),
        ),
    ),
)
