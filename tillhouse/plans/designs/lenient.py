"""Warehouse design with a fixed CSV schema that quarantines malformed rows, accepts zeros and fills missing codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    initcap,
    lit,
    nvl2,
    upper,
    zeroifnull,
)

from tillhouse.feed import LINEAGE_FIELDS
from tillhouse.functions.cleansing import Bands, clean_text, null_outside
from tillhouse.functions.dates import month_start
from tillhouse.functions.keys import composite_key
from tillhouse.functions.money import line_amounts, rounded_mean, total
from tillhouse.functions.parsing import parse
from tillhouse.operators.expectations import Expectation
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.calendar import observed_calendar
from tillhouse.plans.design import Design, GoldTable, View
from tillhouse.plans.measures import CANCELLED, RETURNED
from tillhouse.plans.policy import (
    HIGH_PRECISION_DISCOUNT_TYPE,
    VALID_AGE_RANGE,
    PROVENANCE,
    CleaningPolicy,
    gender_label,
    parse_fields,
)
from tillhouse.sources.landing import ColumnLayout
from tillhouse.streaming.flows import FirstSeenFlow, History, ScdType1Flow, AppendFlow

UNKNOWN = "UNKNOWN"
# Age band labels mapped to their inclusive lower bounds.
AGE_BANDS = Bands(
    {
        "UNDER_18": 0,
        "18_24": 18,
        "25_34": 25,
        "35_44": 35,
        "45_54": 45,
        "55_64": 55,
        "65_PLUS": 65,
    },
    UNKNOWN,
)

_CLUSTER_BY = ("order_date", "state", "product_category")


def clean(bronze: DataFrame) -> DataFrame:
    """Parse raw fields, fill missing codes with defaults and derive measures.

    The age band is computed before age validation, so an age of 133 is set to null but still labeled 65_PLUS.
    """
    cleaned = parse_fields(bronze, discount_type="decimal(9,2)").withColumns(
        {
            "is_rescued": (
                col("is_rescued") if "is_rescued" in bronze.columns else lit(False)
            ),
            "customer_id": clean_text("customer_id"),
            "product_id": clean_text("product_id"),
            "customer_age": null_outside("customer_age", *VALID_AGE_RANGE),
            "customer_age_band": AGE_BANDS.label("customer_age"),
            "gender_normalized": gender_label("MALE", "FEMALE", UNKNOWN),
            "discount_pct": nvl2("raw_discount_pct", "discount_pct", lit(0)).cast(
                "decimal(9,2)"
            ),
            **{
                name: clean_text(name, default=UNKNOWN)
                for name in ("product_category", "city", "state")
            },
            **{
                name: clean_text(name, upper, UNKNOWN)
                for name in ("payment_type", "order_status")
            },
        }
    )
    high_precision_discount = zeroifnull(
        parse("raw_discount_pct", HIGH_PRECISION_DISCOUNT_TYPE)
    )
    amounts = line_amounts(
        "quantity", "unit_price", high_precision_discount
    ).rounded_to("decimal(18,4)")
    return cleaned.withColumns(
        {
            "location_key": composite_key(["city", "state"]),
            "gross_sales_amount": amounts.gross,
            "discount_amount": amounts.discount,
            "net_sales_amount": amounts.net,
            "shipping_lead_days": datediff("ship_date", "order_date"),
            "is_cancelled": col("order_status") == CANCELLED.upper(),
            "is_returned": col("order_status") == RETURNED.upper(),
        }
    )


_DERIVED = (
    *("gross_sales_amount", "discount_amount", "net_sales_amount"),
    *("shipping_lead_days", "is_cancelled", "is_returned"),
)

POLICY = CleaningPolicy(
    name="lenient",
    clean=clean,
    rules=(
        Expectation("well_formed", "NOT is_rescued"),
        *(
            Expectation(f"valid_{field}", f"{field} IS NOT NULL")
            for field in (
                "transaction_id",
                "order_date",
                "ship_date",
                "customer_id",
                "product_id",
            )
        ),
        Expectation("valid_quantity", "quantity >= 0"),
        Expectation("valid_unit_price", "unit_price >= 0"),
        Expectation("valid_discount", "discount_pct BETWEEN 0 AND 100"),
    ),
    columns=(
        *("transaction_id", "order_date", "ship_date"),
        *("customer_id", "customer_age", "customer_age_band", "gender_normalized"),
        *("product_id", "product_category", "quantity", "unit_price", "discount_pct"),
        *(
            "city",
            "state",
            "location_key",
            "payment_type",
            "order_status",
            "ingestion_date",
        ),
        *_DERIVED,
        *PROVENANCE,
    ),
    net_column="net_sales_amount",
)


def _code_dimension(field: str) -> FirstSeenFlow:
    """Create a dimension flow for a single code column, with a title-case display name."""
    code_col = f"{field}_code"
    name_col = f"{field}_name"
    return FirstSeenFlow(
        prepare=lambda silver: silver.withColumns(
            {code_col: col(field), name_col: initcap(field)}
        ),
        keys=[code_col],
        sequence_by="ingested_at",
        attributes=[name_col],
    )


CUSTOMERS = ScdType1Flow(
    keys=["customer_id"],
    sequence_by=["ingested_at", "row_hash"],
    columns=[
        "customer_age",
        "customer_age_band",
        "gender_normalized",
        "city",
        "state",
        "location_key",
    ],
)
CUSTOMER_MOVES = History(
    keys=["customer_id"],
    sequence_by="ingested_at",
    tracked=["city", "state"],
    carried=["customer_age", "gender_normalized"],
    tie_break=["row_hash"],
)
PRODUCTS = ScdType1Flow(
    prepare=lambda silver: silver.withColumnsRenamed(
        {
            "unit_price": "last_known_unit_price",
            "discount_pct": "last_known_discount_pct",
        }
    ),
    keys=["product_id"],
    sequence_by=["ingested_at", "row_hash"],
    columns=["product_category", "last_known_unit_price", "last_known_discount_pct"],
)
# A pipe delimiter in a city name can cause a key collision between two locations, giving that key multiple versions.
LOCATIONS = History(
    keys=["location_key"],
    sequence_by="ingested_at",
    tracked=["city", "state"],
    tie_break=["row_hash"],
)
PAYMENT_TYPES = _code_dimension("payment_type")
ORDER_STATUSES = _code_dimension("order_status")
SALES = AppendFlow(
    prepare=lambda silver: silver.withColumnsRenamed(
        {"payment_type": "payment_type_code", "order_status": "order_status_code"}
    ),
    columns=(
        *("transaction_id", "order_date", "ship_date", "ingestion_date"),
        *(
            "customer_id",
            "product_id",
            "location_key",
            "payment_type_code",
            "order_status_code",
        ),
        *(
            "customer_age_band",
            "gender_normalized",
            "product_category",
            "city",
            "state",
        ),
        *("quantity", "unit_price", "discount_pct"),
        *_DERIVED,
        *LINEAGE_FIELDS,
    ),
    cluster_by=_CLUSTER_BY,
)


def daily_state_category_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales, customer counts, cancellations and returns by day, state and category."""
    return sales.groupBy("order_date", "state", "product_category").agg(
        count("*").alias("transaction_count"),
        count_distinct("customer_id").alias("distinct_customer_count"),
        F.sum("quantity").alias("units_sold"),
        *(
            total(name, 4).alias(name)
            for name in ("gross_sales_amount", "discount_amount", "net_sales_amount")
        ),
        count_if("is_cancelled").alias("cancelled_transaction_count"),
        count_if("is_returned").alias("returned_transaction_count"),
    )


def monthly_segment_sales(sales: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the age band, gender and payment type recorded on each order."""
    month = month_start("order_date").alias("order_month")
    return sales.groupBy(
        month, "customer_age_band", "gender_normalized", "payment_type_code"
    ).agg(
        count("*").alias("transaction_count"),
        count_distinct("customer_id").alias("distinct_customer_count"),
        total("net_sales_amount", 4).alias("net_sales_amount"),
        rounded_mean("net_sales_amount", 18, 4).alias("avg_transaction_value"),
        rounded_mean("discount_pct", 9, 2).alias("avg_discount_pct"),
    )


def monthly_state_category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate monthly sales by state and current product category, not the category recorded on the order."""
    categories = products.select("product_id", "product_category")
    return (
        join_dimension(sales.drop("product_category"), categories, ["product_id"])
        .groupBy(
            month_start("order_date").alias("sales_month"), "state", "product_category"
        )
        .agg(
            count("*").alias("transaction_count"),
            count_distinct("customer_id").alias("distinct_customer_count"),
            F.sum("quantity").alias("total_units"),
            total("net_sales_amount", 2).alias("net_sales_amount"),
            rounded_mean("net_sales_amount", 18, 2).alias("avg_transaction_amount"),
        )
    )


DESIGN = Design(
    layout=ColumnLayout(rescue=True),
    policy=POLICY,
    cluster_silver_by=_CLUSTER_BY,
    stages=(
        (
            GoldTable(
                "dim_customer", CUSTOMERS, "Each customer as most recently loaded"
            ),
            GoldTable("dim_product", PRODUCTS, "Each product as most recently loaded"),
            GoldTable(
                "dim_location", LOCATIONS, "History of each destination, load by load"
            ),
            GoldTable(
                "dim_payment_type",
                PAYMENT_TYPES,
                "Payment types, valid from their first load",
            ),
            GoldTable(
                "dim_order_status",
                ORDER_STATUSES,
                "Order statuses, valid from their first load",
            ),
            GoldTable(
                "dim_calendar",
                View(observed_calendar, ["silver"]),
                "The order and ship dates that occur",
            ),
            GoldTable(
                "fact_sales",
                SALES,
                "Every accepted order line, repeats included",
                "net_sales_amount",
            ),
        ),
        (
            GoldTable(
                "daily_state_category_sales",
                View(
                    daily_state_category_sales, ["fact_sales"], order_date="order_date"
                ),
                "Sales, cancellations and returns by day, state and category",
                "net_sales_amount",
            ),
            GoldTable(
                "monthly_segment_sales",
                View(monthly_segment_sales, ["fact_sales"], order_date="order_month"),
                "Monthly sales by age band, gender and payment type",
                "net_sales_amount",
            ),
            GoldTable(
                "monthly_state_category_sales",
                View(monthly_state_category_sales, ["fact_sales", "dim_product"]),
                "Monthly sales by state and current product category",
                "net_sales_amount",
            ),
        ),
    ),
)
