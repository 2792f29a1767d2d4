"""A warehouse design that corrects invalid measures instead of dropping rows, and logs every change in load order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    initcap,
    lit,
    zeroifnull,
)

from tillhouse.feed import LINEAGE_FIELDS, RAW_FIELDS
from tillhouse.functions.cleansing import clamp_min, default_outside, null_outside
from tillhouse.functions.dates import month_start
from tillhouse.functions.keys import attribute_hash, concat_attributes
from tillhouse.functions.money import (
    line_amounts,
    rounded_mean,
    rounded_quotient,
    total,
)
from tillhouse.operators.expectations import Expectation
from tillhouse.operators.runs import END, START
from tillhouse.operators.scd import change_log
from tillhouse.plans.design import Design, GoldTable, View
from tillhouse.plans.policy import (
    HIGH_PRECISION_DISCOUNT_TYPE,
    PERCENT_RANGE,
    VALID_AGE_RANGE,
    PROVENANCE,
    CleaningPolicy,
    gender_label,
    parse_fields,
)
from tillhouse.sources.landing import ColumnLayout
from tillhouse.streaming.flows import ScdType1Flow
from tillhouse.streaming.rollups import Rollup

_LOAD_ORDER = ("ingested_at", "transaction_id", "row_hash")


def clean(bronze: DataFrame) -> DataFrame:
    """Correct out-of-range quantities, prices and discounts, keeping the parsed values in ``*_raw`` columns.

    A null price is treated as zero when computing amounts.
    """
    cleaned = parse_fields(bronze).withColumns(
        {
            "customer_age": null_outside("customer_age", *VALID_AGE_RANGE),
            "gender": gender_label("Male", "Female", "Unknown"),
            "product_category": initcap("product_category"),
            "payment_type": coalesce("payment_type", lit("Unknown")),
            "quantity_raw": col("quantity"),
            "quantity": clamp_min("quantity", 0),
            "unit_price_raw": col("unit_price"),
            "unit_price": null_outside("unit_price", 0),
            "discount_pct_raw": col("discount_pct"),
            "discount_pct": default_outside("discount_pct", *PERCENT_RANGE, 0, 0).cast(
                HIGH_PRECISION_DISCOUNT_TYPE
            ),
        }
    )
    amounts = line_amounts(
        "quantity", zeroifnull("unit_price"), "discount_pct"
    ).rounded_to("decimal(38,6)")
    return cleaned.withColumns(
        {
            "gross_amount": amounts.gross,
            "discount_amount": amounts.discount,
            "net_amount": amounts.gross - amounts.discount,
            "ship_lag_days": datediff("ship_date", "order_date"),
            "order_month": month_start("order_date"),
        }
    )


_DERIVED = (
    "gross_amount",
    "discount_amount",
    "net_amount",
    "ship_lag_days",
    "order_month",
)

POLICY = CleaningPolicy(
    name="clamp",
    clean=clean,
    rules=[
        Expectation(f"valid_{field}", f"{field} IS NOT NULL")
        for field in ("transaction_id", "customer_id", "product_id", "ingestion_date")
    ],
    columns=(
        *(
            "transaction_id",
            "order_date",
            "ship_date",
            "customer_id",
            "customer_age",
            "gender",
        ),
        *("product_id", "product_category"),
        *(
            "quantity_raw",
            "quantity",
            "unit_price_raw",
            "unit_price",
            "discount_pct_raw",
            "discount_pct",
        ),
        *("city", "state", "payment_type", "order_status", "ingestion_date"),
        *_DERIVED,
        *PROVENANCE,
    ),
)


def customer_change_log(silver: DataFrame) -> DataFrame:
    """Build a customer history with one version per change in age, gender, city, state or payment type."""
    attributes = ["customer_age", "gender", "city", "state", "payment_type"]
    versions = change_log(
        silver,
        ["customer_id"],
        _LOAD_ORDER,
        attributes,
        state=concat_attributes(attributes),
    )
    hash_column = attribute_hash(attributes).alias("attribute_hash")
    return _with_effective_dates(
        versions.select("customer_id", *attributes, hash_column, START, END)
    )


def product_price_log(silver: DataFrame) -> DataFrame:
    """Build a product history with one version per change in category or price."""
    return _with_effective_dates(
        change_log(
            silver, ["product_id"], _LOAD_ORDER, ["product_category", "unit_price"]
        )
    )


def _with_effective_dates(versions: DataFrame) -> DataFrame:
    flagged = versions.withColumn("is_current", col(END).isNull())
    return flagged.withColumnsRenamed(
        {START: "effective_start_ts", END: "effective_end_ts"}
    )


SALES = ScdType1Flow(
    keys=["transaction_id"],
    sequence_by=["ingested_at", "row_hash", "source_file"],
    columns=(
        *(field for field in RAW_FIELDS if field != "transaction_id"),
        *_DERIVED,
        *LINEAGE_FIELDS,
    ),
)

DAILY_STATE_SALES = Rollup(
    by=["order_date", "state"],
    summed=[
        "quantity",
        "gross_amount",
        "discount_amount",
        "net_amount",
        "ship_lag_days",
    ],
    measures=lambda: [
        col("row_count").alias("total_orders"),
        col("quantity").alias("total_units"),
        col("gross_amount").cast("decimal(38,2)").alias("gross_revenue"),
        col("discount_amount").cast("decimal(38,2)").alias("total_discount"),
        col("net_amount").cast("decimal(38,2)").alias("net_revenue"),
        rounded_quotient(col("net_amount"), col("row_count"), 38, 2).alias(
            "avg_order_value"
        ),
        rounded_quotient(col("ship_lag_days"), col("ship_lag_days_count"), 12, 2).alias(
            "avg_ship_lag_days"
        ),
    ],
)


def category_payment_prices(sales: DataFrame) -> DataFrame:
    """Aggregate units, revenue, average discount and average price by state, category, payment type and status."""
    return sales.groupBy(
        "state", "product_category", "payment_type", "order_status"
    ).agg(
        count("*").alias("txn_count"),
        F.sum("quantity").alias("units_sold"),
        total("net_amount", 2).alias("net_revenue"),
        rounded_mean("discount_pct", 9, 2).alias("avg_discount_pct"),
        rounded_mean("unit_price", 18, 2).alias("avg_unit_price"),
    )


DESIGN = Design(
    layout=ColumnLayout(evolve=True, rescue=True),
    policy=POLICY,
    stages=(
        (
            GoldTable(
                "dim_customer",
                View(customer_change_log, ["silver"], current_when="is_current"),
                "Every change to a customer, in load order",
            ),
            GoldTable(
                "dim_product",
                View(product_price_log, ["silver"], current_when="is_current"),
                "Every change to a product's category or price, in load order",
            ),
            GoldTable(
                "fact_sales",
                SALES,
                "Each transaction as most recently loaded",
                "net_amount",
            ),
        ),
        (
            GoldTable(
                "daily_state_sales",
                View(DAILY_STATE_SALES.build, ["fact_sales"]),
                "Revenue and shipping lag by day and state",
                "net_revenue",
            ),
            GoldTable(
                "category_payment_prices",
                View(category_payment_prices, ["fact_sales"]),
                "Units, revenue and prices by state, category, payment type and status",
                "net_revenue",
            ),
        ),
    ),
)
