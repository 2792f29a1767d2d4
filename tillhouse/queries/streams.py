"""Streaming jobs. Each streams the raw tables in one or more triggered runs and returns the stored output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import incremental
from tillhouse.plans.designs import clamp, flag, keyed, nullify, standard
from tillhouse.plans.star import Star
from tillhouse.queries.inputs import incremental_inboxes, scratch_target
from tillhouse.sources.catalog import publish_table
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.scratch import cleaning_up, new_scratch_path


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows into bronze, then clean and append them to silver, exactly once across a restart."""
    output_dir = new_scratch_path(spark, "silver_append")
    for inbox in incremental_inboxes(data_dir):
        silver_df = incremental.append_silver(spark, inbox, standard.POLICY, output_dir)
    return silver_df


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per load that pass and fail each warn-only expectation, without dropping any."""
    inbox = Inbox.of_tables(data_dir, "order_feed")
    return incremental.monitor_expectations(
        spark, inbox, keyed.POLICY, new_scratch_path(spark, "expectation_metrics")
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order micro-batches into a fact table with one row per transaction."""
    inbox = Inbox.of_tables(data_dir, "order_feed")
    sales = replace(nullify.SALES, cluster_by=())
    return sales.read(
        incremental.upsert(
            spark,
            inbox,
            nullify.POLICY,
            sales,
            new_scratch_path(spark, "upsert"),
            lots=3,
        )
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the keyed customer history across micro-batches and a restart. Late rows split existing versions."""
    output_dir = new_scratch_path(spark, "customer_history")
    for inbox in incremental_inboxes(data_dir):
        table = incremental.maintain_history(
            spark, inbox, keyed.POLICY, keyed.CUSTOMERS, output_dir
        )
    return keyed.CUSTOMERS.read(table)


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and publish product category history in load order, without rereading earlier loads."""
    target = scratch_target(spark, "product_history")
    gold = flag.DESIGN.gold["dim_product"]
    target.set_up(spark)
    for inbox in incremental_inboxes(data_dir):
        table = incremental.maintain_history(
            spark, inbox, flag.POLICY, flag.PRODUCTS, target.folder
        )
        publish_table(
            table, target.gold, gold.name, gold.comment, {"layer": "gold"}, gold.shown
        )
    return spark.table(f"{target.gold}.{gold.name}")


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history change feed for three runs: initial load, incremental load and no new data."""
    output_dir, (initial_inbox, updated_inbox) = new_scratch_path(
        spark, "change_feed"
    ), incremental_inboxes(data_dir)
    for run_no, inbox in enumerate(
        (initial_inbox, updated_inbox, updated_inbox), start=1
    ):
        changes = incremental.feed_history_changes(
            spark, inbox, keyed.POLICY, keyed.CUSTOMERS, output_dir, run_no
        )
    return changes.read()


def stream_enrich_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new orders to a fact table with the stored dimensions' current surrogate keys, keeping unmatched rows."""
    inbox = Inbox.of_tables(data_dir, "order_arrivals")
    output_dir = new_scratch_path(spark, "enriched")
    with cleaning_up(spark):
        return incremental.append_keyed_facts(
            spark, inbox, Star.read(spark, data_dir), output_dir
        )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh daily sales by state across a restart as corrections move facts between days and states."""
    output_dir = new_scratch_path(spark, "gold_refresh")
    for inbox in incremental_inboxes(data_dir):
        table = incremental.refresh_rollup(
            spark, inbox, clamp.POLICY, clamp.SALES, clamp.DAILY_STATE_SALES, output_dir
        )
    return table.read()
