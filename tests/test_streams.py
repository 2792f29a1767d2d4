"""Tests for streaming failure recovery and for operators applied to streams."""

from dataclasses import replace
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import day

from tests.support import (
    HEADER,
    assert_same_table,
    create_feed_df,
    capture_spark_events,
    order,
    make_order_csv_line,
    collect_row_multiset,
    run_sql,
)
from tillhouse.plans import incremental
from tillhouse.plans.designs import clamp, flag, keyed
from tillhouse.plans.policy import cast_feed
from tillhouse.plans.star import Star, snapshot_current_dimensions, enrich_with_keys
from tillhouse.queries import streams_sql
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.landing import CsvFolder, ColumnLayout
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.tables import read_table
from tillhouse.streaming.ingest import ingest_new_files
from tillhouse.streaming.triggers import append_table


@pytest.mark.parametrize("writes_before_the_stop", [1, 2])
def test_interrupted_batch_is_counted_exactly_once(
    spark, tmp_path, writes_before_the_stop
):
    inbox = Inbox(f"{tmp_path}/inbox")
    job_dir = f"{tmp_path}/job"
    inbox.deliver(create_feed_df(spark, order(), order(quantity="-1")))
    original_append = StoredTable.append
    written_tables = []

    def append_with_failure(table, df, version):
        original_append(table, df, version)
        written_tables.append(table)
        if len(written_tables) == writes_before_the_stop:
            raise InterruptedError("stopped")

    with patch.object(StoredTable, "append", append_with_failure), pytest.raises(
        Exception, match="stopped"
    ):
        incremental.monitor_expectations(spark, inbox, keyed.POLICY, job_dir)
    counts_df = incremental.monitor_expectations(spark, inbox, keyed.POLICY, job_dir)
    assert collect_row_multiset(counts_df, "passed_rows", "failed_rows") == {
        (2, 0): 7,
        (1, 1): 1,
    }
    assert StoredTable(spark, f"{job_dir}/rows").read().count() == 2


def test_stream_static_join_adds_dimension_keys(spark, tmp_path, built_tables):
    tables = built_tables["awkward"]
    stream_df = keyed.POLICY.silver(
        Inbox.of_tables(tables, "order_arrivals").stream(spark)
    )
    enriched_df = enrich_with_keys(
        stream_df, snapshot_current_dimensions(Star.read(spark, tables))
    )
    stored_df = append_table(enriched_df, f"{tmp_path}/facts", f"{tmp_path}/checkpoint")
    assert_same_table(
        stored_df.toArrow(), run_sql(tables, streams_sql.STREAM_ENRICH_FACTS)
    )


def test_history_and_aggregate_are_independent_of_batch_count(
    spark, tmp_path, built_tables
):
    tables = built_tables["awkward"]
    table_names = ("order_feed", "order_arrivals")
    for name in table_names:
        read_table(spark, tables, name).repartition(2).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    inbox = replace(Inbox.of_tables(str(tmp_path), *table_names), files_per_batch=1)

    products = incremental.maintain_history(
        spark, inbox, flag.POLICY, flag.PRODUCTS, f"{tmp_path}/products"
    )
    assert products.version == 4
    assert_same_table(
        flag.PRODUCTS.read(products).toArrow(),
        run_sql(tables, streams_sql.STREAM_PRODUCT_HISTORY),
    )
    rollup = clamp.DAILY_STATE_SALES
    daily_sales = incremental.refresh_rollup(
        spark, inbox, clamp.POLICY, clamp.SALES, rollup, f"{tmp_path}/daily"
    )
    assert_same_table(
        daily_sales.read().toArrow(), run_sql(tables, streams_sql.STREAM_GOLD_REFRESH)
    )


def interrupt_before_table_write():
    return patch.object(
        StoredTable, "replace_slices", side_effect=InterruptedError("stopped")
    )


def test_change_feed_has_no_duplicates_after_interrupted_run(spark, tmp_path):
    inbox = Inbox(f"{tmp_path}/inbox")
    run_job = partial(
        incremental.feed_history_changes,
        spark,
        inbox,
        keyed.POLICY,
        keyed.CUSTOMERS,
        f"{tmp_path}/job",
    )
    inbox.deliver(
        create_feed_df(
            spark,
            order(order_date="2024-03-01"),
            order(order_date="2024-03-09", state="TX"),
        )
    )
    with interrupt_before_table_write(), pytest.raises(InterruptedError):
        run_job(1)
    inbox.deliver(create_feed_df(spark, order(order_date="2024-03-05", state="TX")))
    assert collect_row_multiset(
        run_job(2).read(),
        "run_no",
        "change_type",
        "state",
        day("start_at"),
        day("end_at"),
    ) == {
        (1, "insert", "CA", 1, 9): 1,
        (1, "insert", "TX", 9, None): 1,
        (2, "update_preimage", "CA", 1, 9): 1,
        (2, "update_postimage", "CA", 1, 5): 1,
        (2, "delete", "TX", 9, None): 1,
        (2, "insert", "TX", 5, None): 1,
    }


def test_aggregate_is_updated_exactly_once_on_batch_retry(spark, tmp_path):
    inbox = Inbox(f"{tmp_path}/inbox")
    rollup = clamp.DAILY_STATE_SALES
    run_job = partial(
        incremental.refresh_rollup,
        spark,
        inbox,
        clamp.POLICY,
        clamp.SALES,
        rollup,
        f"{tmp_path}/job",
    )
    inbox.deliver(create_feed_df(spark, order(), order(transaction_id="2")))
    with interrupt_before_table_write(), pytest.raises(Exception, match="stopped"):
        run_job()
    assert collect_row_multiset(run_job().read(), "total_orders", "net_revenue") == {
        (2, 36): 1
    }


def test_batch_and_stream_handle_extreme_and_malformed_values(spark, tmp_path):
    # The values are corrupted on purpose.
    prices = {
        "1e2147483647": None,
        "1e-999999999": 0,
        "1e-9999999": 0,
        "0e100": 0,
        "\x015": None,
        "5\x00": None,
    }
    orders = [
        order(
            transaction_id=str(index),
            unit_price=price,
            quantity="\x015",
            ship_date="2024-03-05\x01",
        )
        for index, price in enumerate(prices)
    ]
    feed_df = create_feed_df(spark, *orders)
    inbox = Inbox(f"{tmp_path}/inbox")
    inbox.deliver(feed_df)
    streamed_df = incremental.append_silver(
        spark, inbox, flag.POLICY, f"{tmp_path}/job"
    )
    expected = {
        (index, price, None, None): 1 for index, price in enumerate(prices.values())
    }
    for df in (cast_feed(feed_df), flag.POLICY.silver(feed_df), streamed_df):
        assert (
            collect_row_multiset(
                df, "transaction_id", "unit_price", "quantity", "ship_date"
            )
            == expected
        )


def test_ingestion_scans_each_batch_once(spark, tmp_path, scratch_dir):
    (tmp_path / "landing").mkdir()
    for index, fields in enumerate([HEADER.split(","), HEADER.split(",")[::-1]]):
        lines = [
            "",
            ",".join(fields),
            make_order_csv_line(fields, transaction_id=str(index)),
        ]
        (tmp_path / "landing" / f"{index}.csv").write_text("\n".join(lines))
    source = CsvFolder(f"{tmp_path}/landing")
    bronze = StoredTable(spark, f"{tmp_path}/bronze")
    events = capture_spark_events(
        spark,
        lambda: ingest_new_files(
            source, ColumnLayout(), bronze, f"{tmp_path}/checkpoint"
        ),
    )
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    assert sum("Scan text" in str(stage["RDD Info"]) for stage in stages) == 1
    assert collect_row_multiset(bronze.read(), "transaction_id", "source_file") == {
        ("0", "0.csv"): 1,
        ("1", "1.csv"): 1,
    }
    assert not list(scratch_dir.glob("pinned_*"))
