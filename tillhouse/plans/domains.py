"""Distinct values observed in sales data, used to validate new feeds and populate pick lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tillhouse.functions.columns import explode_rows

# Maps each domain to its one or two source columns.
DOMAINS = {
    "product": ("product_id", "product_category"),
    "location": ("city", "state"),
    "payment_type": ("payment_type",),
    "order_status": ("order_status",),
}
HIGHEST_ID = "max_transaction_id"

_VALUES = ("first_value", "second_value")


def value_domains(silver_df: DataFrame) -> DataFrame:
    """Return the distinct values of each domain and the maximum transaction ID in a single scan.

    Nulls are kept in two-column domains and dropped from single-column domains.
    """
    null_string = lit(None).cast("string")
    domain_values = explode_rows(
        {
            "domain_name": name,
            **dict.fromkeys(_VALUES, null_string),
            **dict(zip(_VALUES, map(col, fields))),
        }
        for name, fields in {**DOMAINS, HIGHEST_ID: ()}.items()
    )
    domain = col("domain_name")
    first_value = when(domain == HIGHEST_ID, col("highest").cast("string")).otherwise(
        col("first_value")
    )
    return (
        silver_df.select("transaction_id", domain_values)
        .groupBy(domain, *_VALUES)
        .agg(F.max("transaction_id").alias("highest"))
        .select(domain, first_value.alias("first_value"), "second_value")
        .filter(
            isnotnull("first_value")
            | domain.isin([name for name, fields in DOMAINS.items() if len(fields) > 1])
        )
    )
