"""Measures shared by several sales aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

# Terminal order statuses, as they appear in the feed.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"


def count_orders_with_status(status: str) -> Column:
    """Return an aggregate expression that counts rows with exactly this order status."""
    return count_if(col("order_status") == status)


def outcome_counts(*statuses: str) -> list[Column]:
    """Return one count aggregate per status, with an alias such as ``returned_orders``."""
    return [
        count_orders_with_status(status).alias(f"{status.lower()}_orders")
        for status in statuses
    ]
