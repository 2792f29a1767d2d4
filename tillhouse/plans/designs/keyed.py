"""Star schema design whose fact table holds surrogate keys to the customer, product, date and location dimensions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from tillhouse.feed import ID_FIELDS, LINEAGE_FIELDS
from tillhouse.functions.dates import date_key
from tillhouse.functions.money import line_amounts, ratio, total, unrounded_mean
from tillhouse.operators.expectations import Expectation
from tillhouse.operators.joins import JoinType, join_aggregated_facts, resolve_keys
from tillhouse.operators.numbering import number_distinct
from tillhouse.operators.ranking import KEY_HASH, group_by_hashed_key
from tillhouse.operators.runs import START
from tillhouse.operators.scd import current_rows
from tillhouse.plans.calendar import observed_calendar
from tillhouse.plans.design import Design, GoldTable, View
from tillhouse.plans.policy import (
    PROVENANCE,
    CleaningPolicy,
    gender_label,
    parse_fields,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import ColumnLayout
from tillhouse.sources.scratch import pin, run_and_checkpoint
from tillhouse.streaming.flows import History

PLACE = ("city", "state")
CUSTOMER_ATTRIBUTES = ("customer_age", "gender", *PLACE)
MEASURES = (
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "days_to_ship",
)


def clean(bronze: DataFrame) -> DataFrame:
    """Parse raw fields and derive measures without trimming text or correcting discounts.

    A null discount gives a null net amount, and a discount over 100% gives a negative one.
    """
    amounts = line_amounts("quantity", "unit_price", "discount_pct")
    return parse_fields(
        bronze, "decimal(10,2)", "decimal(5,2)", exact_dates=True
    ).withColumns(
        {
            "gender": gender_label("Male", "Female", "Unknown"),
            "payment_type": coalesce("payment_type", lit("Unknown")),
            "gross_amount": amounts.gross.cast("decimal(21,2)"),
            "discount_amount": amounts.discount.cast("decimal(38,6)"),
            "net_amount": amounts.net.cast("decimal(38,6)"),
            "days_to_ship": datediff("ship_date", "order_date"),
        }
    )


_VALUE_CHECKS = {
    "order_date": "order_date IS NOT NULL",
    "ship_date": "ship_date IS NOT NULL",
    "quantity": "quantity >= 0",
    "unit_price": "unit_price > 0",
    "customer_age": "customer_age BETWEEN 0 AND 120",
}
WARNINGS = (
    *(
        Expectation(f"valid_{field}", f"{field} IS NOT NULL", "warn")
        for field in ID_FIELDS
    ),
    *(
        Expectation(f"valid_{field}", check, "warn")
        for field, check in _VALUE_CHECKS.items()
    ),
)
# Only the raw IDs must be non-null: a row with an unparseable transaction ID is kept with a null ID.
_USABLE = " AND ".join(
    [*(f"raw_{field} IS NOT NULL" for field in ID_FIELDS), *_VALUE_CHECKS.values()]
)

POLICY = CleaningPolicy(
    name="keyed",
    clean=clean,
    rules=(Expectation("usable_row", _USABLE), *WARNINGS),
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
        *MEASURES,
        *("city", "state", "payment_type", "order_status", "ingestion_date"),
        *PROVENANCE,
    ),
)

CUSTOMERS = History(
    keys=["customer_id"],
    sequence_by="order_date",
    tracked=CUSTOMER_ATTRIBUTES,
    tie_break=["row_hash"],
    surrogate_key="customer_key",
)
PRODUCTS = History(
    keys=["product_id"],
    sequence_by="order_date",
    tracked=["product_category"],
    tie_break=["row_hash"],
    surrogate_key="product_key",
)


def filter_with_location(silver: DataFrame) -> DataFrame:
    """Return rows with a non-null city and state. Only these are loaded into the fact table."""
    return silver.dropna(subset=PLACE)


def numbered_locations(silver: DataFrame) -> DataFrame:
    """Assign sequential surrogate keys to distinct locations, ordered by state and city.

    Keys are not stable: adding a location shifts the keys of all locations that sort after it.
    """
    locations = number_distinct(
        filter_with_location(silver), ["state", "city"], "location_key"
    )
    return locations.select(col("location_key").cast("int"), *PLACE)


def with_keys(
    silver: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    how: JoinType,
) -> DataFrame:
    """Add date, location, product and customer keys. Each dimension must have one row per natural key."""
    lookups = [
        (locations.select(*PLACE, "location_key"), PLACE),
        (
            products.select(
                "product_id", "product_key", col(START).alias("product_start_at")
            ),
            ["product_id"],
        ),
        (
            customers.select(
                "customer_id", "customer_key", col(START).alias("customer_start_at")
            ),
            ["customer_id"],
        ),
    ]
    return resolve_keys(silver, lookups, how).withColumns(
        {
            "order_date_key": date_key("order_date"),
            "ship_date_key": date_key("ship_date"),
        }
    )


def keyed_sales(
    silver: DataFrame, customers: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the sales fact table.

    Keys reference the supplied current dimension rows, not the versions in effect on the order date.
    """
    return with_keys(silver, customers, products, locations, "inner").select(
        "transaction_id",
        *(
            "customer_key",
            "customer_id",
            "customer_start_at",
            "product_key",
            "product_id",
            "product_start_at",
        ),
        *("order_date_key", "ship_date_key", "location_key"),
        *MEASURES,
        *("payment_type", "order_status", "order_date", "ship_date"),
    )


class KeyedStar(NamedTuple):
    """The silver data, the fact table built from it, and the dimension rows that the fact table references."""

    silver: DataFrame
    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    locations: DataFrame


def build_star(silver: DataFrame) -> KeyedStar:
    """Build the fact table and its dimensions in a single batch.

    Silver is materialized first so that the source is read and cleaned only once. The dimensions are materialized
    so that Spark has size statistics when it plans the joins.
    """
    spark, silver = silver.sparkSession, pin(
        silver.drop("ingestion_date", *LINEAGE_FIELDS)
    )
    dimensions = run_concurrently(
        spark,
        [
            lambda: pin(current_rows(CUSTOMERS.build(silver))),
            lambda: pin(current_rows(PRODUCTS.build(silver))),
            lambda: run_and_checkpoint(spark, lambda: numbered_locations(silver)),
        ],
    )
    return KeyedStar(silver, keyed_sales(silver, *dimensions), *dimensions)


def daily_category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate daily sales by current product category. Rows with a null discount count toward gross but not net.

    Sales are pre-aggregated by product and day so that high-volume products do not skew the join.
    """
    product_totals = sales.groupBy("product_id", "order_date").agg(
        count("*").alias("orders"),
        count("net_amount").alias("priced_orders"),
        *(
            F.sum(name).alias(name)
            for name in ("quantity", "gross_amount", "discount_amount", "net_amount")
        ),
    )
    return (
        join_aggregated_facts(
            product_totals, products, ["product_id"], ["product_category"]
        )
        .groupBy(col("order_date").alias("date_value"), "product_category")
        .agg(
            F.sum("orders").alias("transaction_count"),
            F.sum("quantity").alias("total_quantity"),
            total("gross_amount", 2).alias("total_gross_sales"),
            total("discount_amount", 6).alias("total_discounts"),
            total("net_amount", 6).alias("total_net_sales"),
            ratio(F.sum("net_amount"), F.sum("priced_orders")).alias(
                "avg_transaction_value"
            ),
        )
    )


def customer_lifetime_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's lifetime purchase metrics and tenure, along with their current attributes."""
    customer_metrics = group_by_hashed_key(sales, ["customer_id"]).agg(
        count("*").alias("total_transactions"),
        F.sum("quantity").alias("total_items_purchased"),
        total("net_amount", 6).alias("lifetime_value"),
        unrounded_mean("net_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
        datediff(F.max("order_date"), F.min("order_date")).alias(
            "customer_tenure_days"
        ),
    )
    joined = join_aggregated_facts(
        customer_metrics, customers, ["customer_id"], CUSTOMER_ATTRIBUTES
    )
    return joined.select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        *customer_metrics.drop(KEY_HASH, "customer_id").columns,
    )


def gender_summary(silver: DataFrame) -> DataFrame:
    """Return the row count and average order value per gender, as a quick check of gender normalization."""
    return silver.groupBy("gender").agg(
        count("*").alias("row_count"),
        unrounded_mean("net_amount").alias("avg_order_value"),
    )


DESIGN = Design(
    layout=ColumnLayout(rescue=True),
    policy=POLICY,
    stages=(
        (
            GoldTable(
                "dim_customer",
                CUSTOMERS,
                "History of each customer's age, gender and place",
            ),
            GoldTable("dim_product", PRODUCTS, "History of each product's category"),
            GoldTable(
                "dim_location",
                View(numbered_locations, ["silver"]),
                "Destinations, numbered by state and city",
            ),
            GoldTable(
                "dim_date",
                View(observed_calendar, ["silver"]),
                "The order and ship dates that occur",
            ),
        ),
        (
            GoldTable(
                "fact_sales",
                View(
                    keyed_sales,
                    ["silver", "dim_customer", "dim_product", "dim_location"],
                ),
                "Order lines with the keys of the current dimension rows",
                "net_amount",
            ),
        ),
        (
            GoldTable(
                "daily_category_sales",
                View(daily_category_sales, ["fact_sales", "dim_product"]),
                "Sales by day and current product category",
                "total_net_sales",
            ),
            GoldTable(
                "customer_lifetime_value",
                View(customer_lifetime_value, ["fact_sales", "dim_customer"]),
                "Each customer's orders, spend and tenure",
                "lifetime_value",
            ),
        ),
    ),
)
