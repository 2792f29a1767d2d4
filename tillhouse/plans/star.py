"""Queries over an existing star schema, which may have data quality issues."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    desc_nulls_last,
    year,
)

from tillhouse.functions.columns import any_of
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import line_amounts, total
from tillhouse.operators.joins import join_current, resolve_keys
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.scd import current_versions
from tillhouse.operators.temporal import valid_versions
from tillhouse.plans.designs import keyed
from tillhouse.sources.scratch import pin, checkpoint_concurrently
from tillhouse.sources.tables import read_table


@dataclass(frozen=True)
class Star:
    """Order line facts and dimensions. Each dimension has a ``<name>_key``; SCD Type 2 ones also have a ``<name>_id``."""

    facts: DataFrame
    customers: DataFrame
    products: DataFrame
    locations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Load the star schema from the retailer's tables in ``data_dir``."""
        table_names = (
            "posted_orders",
            "customer_versions",
            "product_versions",
            "ship_locations",
        )
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    @property
    def histories(self) -> list[tuple[str, DataFrame]]:
        """The SCD Type 2 dimensions as ``(name, DataFrame)`` pairs."""
        return [("customer", self.customers), ("product", self.products)]

    @property
    def dimensions(self) -> list[tuple[str, DataFrame]]:
        """All dimensions as ``(name, DataFrame)`` pairs."""
        return [*self.histories, ("location", self.locations)]


def sales_by_month_name(star: Star) -> DataFrame:
    """Aggregate sales of current products by year, month and category, ranked by latest year, then highest sales."""
    net = line_amounts("quantity", "unit_price", "discount_pct").net
    monthly_df = (
        join_current(star.facts, star.products, ["product_key"])
        .groupBy(month_start("order_date").alias("month"), "product_category")
        .agg(
            total(net, 6).alias("total_sales"),
            count_distinct("transaction_id").alias("transaction_count"),
        )
        .select(
            year("month").alias("order_year"),
            date_format("month", "MMMM").alias("month_name"),
            "*",
        )
        .drop("month")
    )
    order_by = [
        desc("order_year"),
        desc_nulls_last("total_sales"),
        asc("month_name"),
        asc("product_category"),
    ]
    ranked_df = number_rows(monthly_df, order_by, "report_position")
    return ranked_df.withColumn("report_position", col("report_position").cast("int"))


def point_in_time_sales(star: Star) -> DataFrame:
    """Aggregate yearly sales by customer state and product category as of the order date.

    ``restated_count`` counts the facts whose stored surrogate key references a different dimension version.
    """
    id_lookups = [
        (dim_df.select(f"{name}_key", f"{name}_id"), [f"{name}_key"])
        for name, dim_df in star.histories
    ]
    lines_df = star.facts.selectExpr(
        "customer_key", "product_key", "order_date", "quantity * unit_price AS gross"
    )
    facts_df = pin(resolve_keys(lines_df, id_lookups, "left"))
    as_of_lookups = [
        (
            valid_versions(
                facts_df, dim_df, [f"{name}_id"], "order_date", f"{name}_key", name
            ),
            [f"{name}_id", "order_date"],
        )
        for name, dim_df in star.histories
    ]
    restated_df = resolve_keys(facts_df, as_of_lookups, "left")
    is_restated = any_of(
        col(f"{name}.{name}_key") != col(f"{name}_key") for name, _ in star.histories
    )
    return restated_df.groupBy(
        year("order_date").alias("order_year"),
        "customer.state",
        "product.product_category",
    ).agg(
        count("*").alias("order_count"),
        total("gross", 2).alias("gross_amount"),
        count_if(is_restated).alias("restated_count"),
    )


def snapshot_current_dimensions(star: Star) -> Star:
    """Return the star with each dimension reduced to one current row per natural key and checkpointed as a snapshot."""
    dimensions = checkpoint_concurrently(
        *(
            current_versions(dim_df, [f"{name}_id"], f"{name}_key")
            for name, dim_df in star.histories
        ),
        latest_per_key(star.locations, keyed.PLACE, ["location_key"]),
    )
    return Star(star.facts, *dimensions)


def enrich_with_keys(silver_df: DataFrame, snapshot: Star) -> DataFrame:
    """Add surrogate keys from :func:`snapshot_current_dimensions` to a silver batch or stream, keeping unmatched rows."""
    return keyed.with_keys(
        silver_df, snapshot.customers, snapshot.products, snapshot.locations, "left"
    ).select(
        *(
            "transaction_id",
            "customer_key",
            "product_key",
            "order_date_key",
            "ship_date_key",
            "location_key",
        ),
        *keyed.MEASURES,
        *("payment_type", "order_status", "ingested_at"),
    )
