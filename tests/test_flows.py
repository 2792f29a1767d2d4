"""Test that incrementally updated tables match a full rebuild."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros

from tests.support import (
    NO_BROADCAST_CONF,
    collect_row_multiset,
    measure_shuffle_bytes,
    capture_task_metrics,
    using_settings,
)
from tillhouse.operators import dealing
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.flows import FirstSeenFlow, History, ScdType1Flow, AppendFlow
from tillhouse.streaming.rollups import Rollup

CHANGES_SCHEMA = "id bigint, at int, tie int, value string, note int"
HISTORY_FLOW = History(
    keys=["id"], sequence_by="at", tracked=["value"], tie_break=["tie"]
)
KEYED_HISTORY_FLOW = replace(HISTORY_FLOW, surrogate_key="key")
LATEST_FLOW = ScdType1Flow(
    keys=["id"], sequence_by=["at", "tie"], columns=["value", "note"]
)
FLOWS = {
    "lines": AppendFlow(columns=["id", "value"], cluster_by=["id"]),
    "latest": replace(LATEST_FLOW, cluster_by=["value"]),
    "first seen": FirstSeenFlow(keys=["id"], sequence_by="at"),
    "history": HISTORY_FLOW,
    "history with carried columns": replace(HISTORY_FLOW, carried=["note"]),
}
WIDE_FLOW = ScdType1Flow(
    keys=["id"], sequence_by=["at"], columns=["at", *(f"value_{i}" for i in range(10))]
)


def process_batch(spark, base_dir, flow, batch):
    """Append a batch to the change log and apply pending changes, as a newly started job would."""
    log = StoredTable(spark, f"{base_dir}/log")
    table = StoredTable(spark, f"{base_dir}/table")
    log.append(
        spark.createDataFrame(batch, CHANGES_SCHEMA).coalesce(1), log.version + 1
    )
    flow.catch_up(table, log)
    return table


@pytest.mark.parametrize(
    ("name", "settings"),
    [
        *((name, {}) for name in FLOWS),
        ("latest", NO_BROADCAST_CONF),
        ("history", NO_BROADCAST_CONF),
    ],
)
def test_incremental_updates_match_full_rebuild(spark, tmp_path, name, settings):
    rng, flow = random.Random(name), FLOWS[name]
    ids = [None, *range(-4, 22)]
    changes = [
        (
            rng.choice(ids),
            rng.randrange(12),
            tie_breaker,
            rng.choice(["A", "A", "B", None]),
            tie_breaker % 3,
        )
        for tie_breaker in rng.sample(range(300), 300)
    ]
    batches = [changes[:200], changes[200:280], changes[280:] + changes[:10]]
    with using_settings(spark, settings):
        for batch in batches:
            table = process_batch(spark, tmp_path, flow, batch)
    expected_df = flow.build(spark.createDataFrame(sum(batches, []), CHANGES_SCHEMA))
    assert flow.read(table).dtypes == expected_df.dtypes and collect_row_multiset(
        flow.read(table)
    ) == collect_row_multiset(expected_df)

    slices_before_replay = table.slices
    flow.update(
        table, spark.createDataFrame(batches[-1], CHANGES_SCHEMA), table.version
    )
    assert StoredTable(spark, f"{tmp_path}/table").slices == slices_before_replay


def test_surrogate_keys_are_stable_and_never_reused(spark, tmp_path):
    def apply_and_get_keys(*batch):
        versions = (
            process_batch(spark, tmp_path, KEYED_HISTORY_FLOW, list(batch))
            .read()
            .collect()
        )
        return {(row.value, row.start_at, row.end_at): row.key for row in versions}

    initial_keys = apply_and_get_keys((1, 1, 0, "A", 0), (1, 5, 0, "A", 0))
    keys_after_split = apply_and_get_keys((1, 3, 0, "B", 0))
    assert set(keys_after_split) == {("A", 1, 3), ("B", 3, 5), ("A", 5, None)}
    assert (
        keys_after_split["A", 1, 3] == initial_keys["A", 1, None]
        and len(set(keys_after_split.values())) == 3
    )
    assert apply_and_get_keys((1, 3, 9, "A", 0)) == initial_keys
    assert apply_and_get_keys((1, 3, 10, "C", 0))["C", 3, 5] > max(
        keys_after_split.values()
    )


def test_null_business_key_raises_and_leaves_dimension_unchanged(spark, tmp_path):
    rows_before = collect_row_multiset(
        process_batch(spark, tmp_path, KEYED_HISTORY_FLOW, [(1, 1, 0, "A", 0)]).read()
    )
    with pytest.raises(Exception, match="id must not be null"):
        process_batch(
            spark,
            tmp_path,
            KEYED_HISTORY_FLOW,
            [(1, 2, 0, "B", 0), (None, 2, 0, "B", 0)],
        )
    assert (
        collect_row_multiset(StoredTable(spark, f"{tmp_path}/table").read())
        == rows_before
    )


def test_correction_rewrites_only_affected_slice_and_retracts_from_old_group(
    spark, tmp_path
):
    rollup = Rollup(["value"], ["note"], lambda: [col("note")])
    delta_counts = []

    def apply_batch(*batch):
        subtotals = StoredTable(spark, f"{tmp_path}/subtotals")

        def update_rollup(deltas_df, version):
            delta_counts.append(deltas_df.count())
            rollup.adjust(subtotals, deltas_df, version)

        fact_table = process_batch(
            spark, tmp_path, replace(LATEST_FLOW, on_change=update_rollup), list(batch)
        )
        return fact_table.slices, dict(rollup.finish(subtotals.read()).collect())

    apply_batch((0, 1, 0, "A", 1), (4, 1, 0, "C", None))
    old_slices, totals = apply_batch(
        (2, 1, 0, "B", 10), (3, 1, 0, None, 100), (5, 1, 0, "C", 7)
    )
    assert totals == {"A": 1, "B": 10, "C": 7, None: 100}
    new_slices, totals = apply_batch(
        (2, 2, 0, "A", 20),
        (5, 2, 0, "A", 0),
        (3, 0, 0, "too late", 0),
        (0, 1, 0, "A", 1),
    )
    assert totals == {"A": 21, "C": None, None: 100} and delta_counts == [2, 3, 4]
    assert new_slices[0] == old_slices[0] and new_slices[1] != old_slices[1]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "bitmap"]
)
@pytest.mark.parametrize("name", ["latest", "history"])
def test_batch_shuffle_bytes_do_not_grow_with_table_size(
    spark, tmp_path, name, settings
):
    late_and_new_rows = [
        (key, key % 3, 0, "new", 0) for key in range(-5_000, 20_000, 10)
    ]

    def measure_batch_shuffle(table_size):
        log, table = (
            StoredTable(spark, f"{tmp_path}/{table_size}/{subdir}")
            for subdir in ("log", "table")
        )
        log.append(
            spark.range(table_size).selectExpr(
                "id", "1 at", "1 tie", "md5(string(id)) value", "0 note"
            ),
            0,
        )
        FLOWS[name].catch_up(table, log)
        with using_settings(spark, settings):
            return measure_shuffle_bytes(
                spark,
                lambda: process_batch(
                    spark, tmp_path / str(table_size), FLOWS[name], late_and_new_rows
                ),
            )

    assert measure_batch_shuffle(200_000) == pytest.approx(
        measure_batch_shuffle(20_000), rel=0.2
    )


def test_incremental_load_skips_log_batches_with_older_timestamps(spark, tmp_path):
    flow = replace(
        HISTORY_FLOW, prepare=lambda df: df.withColumn("at", timestamp_micros("at"))
    )
    for seq, value in ((1, "A"), (5, "A")):
        process_batch(spark, tmp_path, flow, [(1, seq, 0, value, 0)])
    # Corrupt the first batch so that any attempt to read it fails.
    for path in tmp_path.glob("log/v0_*/*.parquet"):
        path.write_bytes(b"corrupted")
    process_batch(spark, tmp_path, flow, [(1, 9, 0, "C", 0)])
    table = process_batch(spark, tmp_path, flow, [(1, 3, 0, "B", 0)])
    assert set(
        collect_row_multiset(table.read(), "value", unix_micros("start_at"))
    ) == {("A", 1), ("B", 3), ("A", 5), ("C", 9)}


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Size tasks for 2,000 wide rows and force a spill when a task sorts more than 5,000."""
    monkeypatch.setattr(dealing, "_VALUES_PER_TASK", 24_000)
    jvm_conf = spark.sparkContext._jsc.sc().env().conf()
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    jvm_conf.set(spill_threshold_key, "5000")
    with using_settings(spark, NO_BROADCAST_CONF):
        yield
    jvm_conf.remove(spill_threshold_key)


def create_wide_changes_df(spark, key_expr, start=0, scans=2):
    value_exprs = (f"id AS {name}" for name in WIDE_FLOW.columns)
    return spark.range(start, start + 60_000, numPartitions=scans).selectExpr(
        f"{key_expr} AS id", *value_exprs
    )


def test_large_batches_of_wide_rows_are_upserted_without_spilling(
    spark, tmp_path, small_tasks
):
    table = StoredTable(spark, f"{tmp_path}/table")
    batches = [
        create_wide_changes_df(spark, "id % 50000", start) for start in (0, 60_000)
    ]
    task_metrics = capture_task_metrics(
        spark,
        lambda: [
            WIDE_FLOW.update(table, batch_df, version)
            for version, batch_df in enumerate(batches)
        ],
    )
    assert collect_row_multiset(WIDE_FLOW.read(table), "id", "value_9") == {
        (seq % 50_000, seq): 1 for seq in range(70_000, 120_000)
    }
    assert sum(task["Disk Bytes Spilled"] for task in task_metrics) == 0


def test_initial_batch_is_written_once_and_calls_on_change_before_commit(
    spark, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/table")
    calls = []
    flow = replace(
        LATEST_FLOW,
        on_change=lambda deltas_df, version: calls.append(
            (table.exists, collect_row_multiset(deltas_df))
        ),
    )
    batch_df = spark.createDataFrame(
        [(1, 1, 0, "A", 5), (1, 2, 0, "B", 6), (2, 1, 0, None, 7)], CHANGES_SCHEMA
    )
    task_metrics = capture_task_metrics(spark, lambda: flow.update(table, batch_df, 0))
    assert calls == [(False, {(1, "B", 6, 2, 0, 1): 1, (2, None, 7, 1, 0, 1): 1})]
    assert (
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics)
        == table.read().count()
        == 2
    )


def test_large_table_of_wide_rows_is_built_in_one_shuffle_without_spilling(
    spark, small_tasks
):
    result_df = WIDE_FLOW.build(create_wide_changes_df(spark, "nullif(id % 50000, 0)"))
    rows = []
    task_metrics = capture_task_metrics(spark, lambda: rows.extend(result_df.collect()))
    assert sorted((row.value_9, row.id) for row in rows) == [
        (seq, seq % 50_000) for seq in range(10_000, 60_000) if seq != 50_000
    ]
    assert sum(task["Disk Bytes Spilled"] for task in task_metrics) == 0
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        == 59_998
    )


def test_hot_key_in_wide_rows_is_distributed_across_tasks(spark, small_tasks):
    result_df = WIDE_FLOW.build(
        create_wide_changes_df(spark, "if(id < 1000, id, 7)", scans=30)
    )
    rows = []
    task_metrics = capture_task_metrics(spark, lambda: rows.extend(result_df.collect()))
    assert sorted((row.id, row.at) for row in rows) == [
        (key, 59_999 if key == 7 else key) for key in range(1000)
    ]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics)
        < 15_000
    )


def test_batch_too_large_to_broadcast_sends_few_bytes_per_key_to_driver(
    spark, tmp_path
):
    def create_batch_df(start, seq):
        ids_df = spark.range(start, start + 600_000, numPartitions=2)
        return ids_df.selectExpr("id", f"{seq} at", "0 tie", "'A' value", f"{seq} note")

    table = StoredTable(spark, f"{tmp_path}/table")
    LATEST_FLOW.update(table, create_batch_df(0, 1), 0)
    with using_settings(spark, NO_BROADCAST_CONF):
        task_metrics = capture_task_metrics(
            spark, lambda: LATEST_FLOW.update(table, create_batch_df(500_000, 2), 1)
        )
    id_ranges_df = (
        table.read().groupBy("note").agg(count("*"), F.min("id"), F.max("id"))
    )
    assert collect_row_multiset(id_ranges_df) == {
        (1, 500_000, 0, 499_999): 1,
        (2, 600_000, 500_000, 1_099_999): 1,
    }
    assert sum(task["Result Size"] for task in task_metrics) < 5 * 600_000
