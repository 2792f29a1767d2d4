"""Sales fact queries at three grains."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.designs import clamp, keyed, standard
from tillhouse.plans.medallion import Target
from tillhouse.queries.inputs import scratch_target, silver
from tillhouse.sources.catalog import materialize


def fact_lines(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write all valid order lines to a table clustered by date and category, and return the stored rows.

    Overwrites any existing table at ``target``, which defaults to a new scratch location.
    """
    target = target or scratch_target(spark, "fact_lines")
    table = standard.DESIGN.gold["fact_sales"]
    target.set_up(spark)
    return materialize(
        standard.SALES.build(silver(spark, data_dir, standard.POLICY)),
        f"{target.folder}/{table.name}",
        target.gold,
        table.name,
        table.comment,
        tags={"layer": "gold"},
        cluster_by=standard.SALES.cluster_by,
    )


def fact_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each transaction."""
    return clamp.SALES.build(silver(spark, data_dir, clamp.POLICY))


def fact_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with surrogate keys for their dates, location and current customer and product versions."""
    return keyed.build_star(silver(spark, data_dir, keyed.POLICY)).sales
