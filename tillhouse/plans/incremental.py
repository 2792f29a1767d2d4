"""Single-table streaming jobs that read raw rows from an inbox.

Each call is one triggered run. All state (tables and checkpoint) is persisted under ``base_dir``, so the next call
resumes where the last run stopped, even from another process.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tillhouse.functions.keys import hash_bucket
from tillhouse.operators.expectations import expectation_report
from tillhouse.operators.runs import START
from tillhouse.plans.designs import keyed
from tillhouse.plans.policy import CleaningPolicy
from tillhouse.plans.star import Star, snapshot_current_dimensions, enrich_with_keys
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.flows import (
    SIGN_COLUMN,
    Flow,
    History,
    ScdType1Flow,
    unchanged,
)
from tillhouse.streaming.rollups import Rollup
from tillhouse.streaming.triggers import append_table, for_each_batch


def append_silver(
    spark: SparkSession, inbox: Inbox, policy: CleaningPolicy, base_dir: str
) -> DataFrame:
    """Append new raw rows to bronze, stream them through the cleaning policy into silver, and return silver."""
    append_table(
        inbox.stream(spark), f"{base_dir}/bronze", f"{base_dir}/bronze_checkpoint"
    )
    bronze_df = Inbox(f"{base_dir}/bronze", inbox.schema).stream(spark)
    return append_table(
        policy.silver(bronze_df), f"{base_dir}/silver", f"{base_dir}/silver_checkpoint"
    )


def append_keyed_facts(
    spark: SparkSession, inbox: Inbox, star: Star, base_dir: str
) -> DataFrame:
    """Append new orders to a fact table with their current dimension keys, and return that table."""
    snapshot = snapshot_current_dimensions(star)
    fact_table = StoredTable(spark, f"{base_dir}/facts")
    for_each_batch(
        inbox.stream(spark),
        f"{base_dir}/checkpoint",
        fact_table,
        lambda batch_df, version: fact_table.append(
            enrich_with_keys(keyed.POLICY.silver(batch_df), snapshot), version
        ),
    )
    return fact_table.read()


def monitor_expectations(
    spark: SparkSession, inbox: Inbox, policy: CleaningPolicy, base_dir: str
) -> DataFrame:
    """Write all cleaned rows unfiltered, along with per-batch pass and fail counts for the policy's warn rules.

    Returns the counts per load and rule. A load may span micro-batches, so the counts are summed on read.
    """
    rows_table = StoredTable(spark, f"{base_dir}/rows")
    counts_table = StoredTable(spark, f"{base_dir}/rule_counts")
    warn_rules = [rule for rule in policy.rules if rule.action == "warn"]

    def write_batch(batch_df: DataFrame, version: int) -> None:
        rows_table.append(batch_df, version)
        counts_table.append(
            expectation_report(
                rows_table.read([version]), warn_rules, by=["ingested_at"]
            ),
            version,
        )

    for_each_batch(
        policy.clean(inbox.stream(spark)).select(*policy.columns),
        f"{base_dir}/checkpoint",
        rows_table,
        write_batch,
    )
    totals = [F.sum(name).alias(name) for name in ("passed_rows", "failed_rows")]
    return counts_table.read().groupBy("ingested_at", "rule_name").agg(*totals)


def upsert(
    spark: SparkSession,
    inbox: Inbox,
    policy: CleaningPolicy,
    flow: Flow,
    base_dir: str,
    lots: int = 1,
) -> StoredTable:
    """Clean each new micro-batch and merge it into a table that does not require a change log.

    Micro-batches consist of whole Parquet files. ``lots`` is the number of sub-batches to split each one into, by
    hash of the row's original source file. It must not change between runs.
    """
    table = StoredTable(spark, f"{base_dir}/table")

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        for bucket in range(lots):
            bucket_df = batch_df.filter(hash_bucket(["source_file"], lots) == bucket)
            flow.update(table, policy.silver(bucket_df), version * lots + bucket)

    for_each_batch(inbox.stream(spark), f"{base_dir}/checkpoint", table, merge_batch)
    return table


def maintain_history(
    spark: SparkSession,
    inbox: Inbox,
    policy: CleaningPolicy,
    history: History,
    base_dir: str,
) -> StoredTable:
    """Append each new micro-batch's log entries, and update the history table from the log after every batch."""
    log = StoredTable(spark, f"{base_dir}/log")
    table = StoredTable(spark, f"{base_dir}/table")
    history_flow = replace(history, prepare=unchanged)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        log.append(history_flow.log_entries(batch_df), version)
        history_flow.catch_up(table, log)

    for_each_batch(
        history.observations(policy.silver(inbox.stream(spark))),
        f"{base_dir}/checkpoint",
        log,
        process_batch,
    )
    return table


def feed_history_changes(
    spark: SparkSession,
    inbox: Inbox,
    policy: CleaningPolicy,
    history: History,
    base_dir: str,
    run_no: int,
) -> StoredTable:
    """Update a history table once for all new batches, append the net changes to a change feed, and return the feed.

    Each changed version, identified by its key and start, is emitted as an ``insert``, a ``delete``, or an
    ``update_preimage`` and ``update_postimage`` pair. Replaying the feed in run order onto an empty table
    reconstructs the history.
    """
    log, table, change_feed = (
        StoredTable(spark, f"{base_dir}/{name}")
        for name in ("log", "table", "change_feed")
    )

    def write_changes(changes_df: DataFrame, version: int) -> None:
        is_new = col(SIGN_COLUMN) > 0
        is_update = count("*").over(Window.partitionBy(*history.keys, START)) > 1
        update_type = when(is_new, "update_postimage").otherwise("update_preimage")
        change_type = (
            when(is_update, update_type)
            .when(is_new, "insert")
            .otherwise("delete")
            .alias("change_type")
        )
        change_feed.append(
            changes_df.select(
                lit(run_no).alias("run_no"), change_type, *map(expr, history.shown)
            ),
            version,
        )

    history_flow = replace(history, prepare=unchanged, on_change=write_changes)
    if change_feed.version > table.version:
        # The previous run stopped after writing to the change feed. Apply those changes before computing new ones.
        history_flow.catch_up(table, log)
    for_each_batch(
        history.observations(policy.silver(inbox.stream(spark))),
        f"{base_dir}/checkpoint",
        log,
        lambda batch_df, version: log.append(
            history_flow.log_entries(batch_df), version
        ),
    )
    history_flow.catch_up(table, log)
    return change_feed


def refresh_rollup(
    spark: SparkSession,
    inbox: Inbox,
    policy: CleaningPolicy,
    facts: ScdType1Flow,
    rollup: Rollup,
    base_dir: str,
) -> StoredTable:
    """Upsert new batches into a fact table, then return the aggregate table, incrementally updated from the changes."""
    aggregate = StoredTable(spark, f"{base_dir}/aggregate")
    subtotals = StoredTable(spark, f"{base_dir}/subtotals")
    upsert(
        spark,
        inbox,
        policy,
        replace(facts, on_change=partial(rollup.adjust, subtotals)),
        base_dir,
    )
    aggregate.replace(rollup.finish(subtotals.read()), subtotals.version)
    return aggregate
