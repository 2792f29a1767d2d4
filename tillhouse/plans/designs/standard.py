"""Default warehouse design that keeps only valid sales and loads each row as an order line, without deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, month, year

from tillhouse.functions.cleansing import Bands, default_outside, null_outside
from tillhouse.functions.keys import composite_key
from tillhouse.functions.money import line_amounts, rounded_mean, total
from tillhouse.operators.expectations import Expectation
from tillhouse.plans.design import Design, GoldTable, View
from tillhouse.plans.policy import (
    PERCENT_RANGE,
    VALID_AGE_RANGE,
    PROVENANCE,
    CleaningPolicy,
    gender_label,
    parse_fields,
    trim_text,
)
from tillhouse.sources.landing import ColumnLayout
from tillhouse.streaming.flows import FirstSeenFlow, ScdType1Flow, AppendFlow

# Age band labels mapped to their inclusive lower bounds.
AGE_BANDS = Bands({"<18": 0, "18-29": 18, "30-44": 30, "45-59": 45, "60+": 60})


def clean(bronze: DataFrame) -> DataFrame:
    """Trim text, null out-of-range ages, default invalid discounts to zero and compute amounts to two decimals."""
    cleaned = trim_text(
        parse_fields(bronze, "decimal(12,2)", "decimal(6,2)")
    ).withColumns(
        {
            "gender_clean": gender_label(
                "Male", "Female", "Unknown", ignore_case=False
            ),
            "customer_age_clean": null_outside("customer_age", *VALID_AGE_RANGE),
            "discount_pct_clean": default_outside(
                "discount_pct", *PERCENT_RANGE, 0, 0
            ).cast("decimal(6,2)"),
        }
    )
    amounts = line_amounts("quantity", "unit_price", "discount_pct_clean").rounded_to(
        "decimal(14,2)"
    )
    return cleaned.withColumns(
        {
            "age_band": AGE_BANDS.label("customer_age_clean"),
            "gross_amount": amounts.gross,
            "net_amount": amounts.net,
            "shipping_delay_days": datediff("ship_date", "order_date"),
            "order_year": year("order_date"),
            "order_month": month("order_date"),
        }
    )


POLICY = CleaningPolicy(
    name="standard",
    clean=clean,
    rules=(
        Expectation("valid_transaction", "transaction_id IS NOT NULL"),
        Expectation("valid_order_date", "order_date IS NOT NULL"),
        Expectation("positive_quantity", "quantity > 0"),
        Expectation("positive_price", "unit_price > 0"),
    ),
    columns=(
        *(
            "transaction_id",
            "order_date",
            "ship_date",
            "customer_id",
            "product_id",
            "product_category",
        ),
        *(
            "quantity",
            "unit_price",
            "city",
            "state",
            "payment_type",
            "order_status",
            "ingestion_date",
        ),
        *(
            "gender_clean",
            "customer_age_clean",
            "age_band",
            "discount_pct_clean",
            "gross_amount",
            "net_amount",
        ),
        *("shipping_delay_days", "order_year", "order_month"),
        *PROVENANCE,
    ),
)


def _with_location_id(silver: DataFrame) -> DataFrame:
    return silver.withColumn("location_id", composite_key(["city", "state"], "md5"))


def _filter_with_location(silver: DataFrame) -> DataFrame:
    return silver.dropna(subset=["city", "state"])


CUSTOMERS = ScdType1Flow(
    keys=["customer_id"],
    sequence_by=["order_date", "row_hash"],
    columns=["customer_age_clean", "gender_clean", "age_band"],
)
PRODUCTS = ScdType1Flow(
    keys=["product_id"],
    sequence_by=["order_date", "row_hash"],
    columns=["product_category"],
)
CATEGORIES = FirstSeenFlow(keys=["product_category"], sequence_by="order_date")
LOCATIONS = FirstSeenFlow(
    prepare=lambda silver: _with_location_id(_filter_with_location(silver)),
    keys=["location_id"],
    sequence_by="order_date",
    attributes=["city", "state"],
)
SALES = AppendFlow(
    prepare=_with_location_id,
    columns=(
        *("transaction_id", "order_status", "payment_type"),
        *("customer_id", "product_id", "product_category", "location_id"),
        *("order_date", "ship_date", "order_year", "order_month"),
        *(
            "quantity",
            "unit_price",
            "discount_pct_clean",
            "gross_amount",
            "net_amount",
            "shipping_delay_days",
        ),
    ),
    cluster_by=["order_date", "product_category"],
)


def sales_by_category_month(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue, discounts and customer counts by product category and month."""
    return sales.groupBy("product_category", "order_year", "order_month").agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("total_units"),
        total("gross_amount", 2).alias("total_gross"),
        total("net_amount", 2).alias("total_net"),
        rounded_mean("discount_pct_clean", 9, 2).alias("avg_discount_pct"),
        rounded_mean("net_amount", 18, 2).alias("avg_order_value"),
        count_distinct("customer_id").alias("distinct_customers"),
    )


def sales_by_state_status(silver: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and customer counts by state and order status, for sales that have a location.

    Every location has both a city and a state, and its state never changes. Filtering on non-null city and state is
    therefore equivalent to joining the current location dimension, and avoids the join.
    """
    return (
        _filter_with_location(silver)
        .groupBy("state", "order_status")
        .agg(
            count("*").alias("order_count"),
            F.sum("quantity").alias("total_units"),
            total("net_amount", 2).alias("total_net"),
            rounded_mean("net_amount", 18, 2).alias("avg_order_value"),
            count_distinct("customer_id").alias("distinct_customers"),
        )
    )


DESIGN = Design(
    layout=ColumnLayout(evolve=True),
    policy=POLICY,
    stages=(
        (
            GoldTable(
                "dim_customer", CUSTOMERS, "Each customer's latest age and gender"
            ),
            GoldTable("dim_product", PRODUCTS, "Each product's latest category"),
            GoldTable(
                "dim_category",
                CATEGORIES,
                "Product categories, valid from their first sale",
            ),
            GoldTable(
                "dim_location", LOCATIONS, "Destinations, valid from their first sale"
            ),
            GoldTable(
                "fact_sales",
                SALES,
                "Every valid order line, repeats included",
                "net_amount",
            ),
        ),
        (
            GoldTable(
                "sales_by_category_month",
                View(
                    sales_by_category_month,
                    ["fact_sales"],
                    order_date="make_date(order_year, order_month, 1)",
                ),
                "Sales of each product category in each month",
                "total_net",
            ),
            GoldTable(
                "sales_by_state_status",
                View(sales_by_state_status, ["silver"]),
                "Sales to each state, by how the orders ended",
                "total_net",
            ),
        ),
    ),
)
