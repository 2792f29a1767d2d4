"""Schema and field groups for the order feed."""

# The sixteen fields of an order line, in source file order.
RAW_FIELDS = (
    "transaction_id",
    "order_date",
    "ship_date",
    "customer_id",
    "customer_age",
    "gender",
    "product_id",
    "product_category",
    "quantity",
    "unit_price",
    "discount_pct",
    "city",
    "state",
    "payment_type",
    "order_status",
    "ingestion_date",
)

ID_FIELDS = ("transaction_id", "customer_id", "product_id")
DATE_FIELDS = ("order_date", "ship_date", "ingestion_date")
NUMERIC_FIELDS = ("customer_age", "quantity", "unit_price", "discount_pct")
CATEGORICAL_FIELDS = (
    "gender",
    "product_category",
    "city",
    "state",
    "payment_type",
    "order_status",
)
TEXT_FIELDS = ("customer_id", "product_id", *CATEGORICAL_FIELDS)

# Ingestion timestamp and source file of each row.
LINEAGE_FIELDS = ("ingested_at", "source_file")

FEED_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in RAW_FIELDS),
        "source_file string",
        "ingested_at timestamp",
    ]
)
