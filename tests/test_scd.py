"""Tests for slowly changing dimensions, compared with hand-computed cases and a brute-force reference."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, struct

from tests.support import collect_row_multiset
from tillhouse.operators.merge import merge_versions
from tillhouse.operators.runs import RunDetector
from tillhouse.operators.scd import (
    as_of,
    change_log,
    current_rows,
    first_seen,
    key_history,
    scd1,
    scd2,
    unpack_bounds,
)
from tillhouse.operators.skew import measure_key_distributions
from tillhouse.operators.temporal import valid_versions

CHANGES_SCHEMA = "id string, at int, tie int, value string, note int"


def random_changes(seed, count=600):
    """Generate skewed change records: one hot key has about half of the rows, with long runs of the same value."""
    rng = random.Random(seed)
    changes = []
    for tie in range(count):
        at = rng.randrange(150)
        value = rng.choice(["A", "B", None]) if at % 50 < 20 else "A"
        key = rng.choice(["hot", "hot", "b", f"c{tie % 40}"])
        changes.append((key, at, tie, value, rng.choice([None, 1, 2])))
    return changes + changes[:50]


def build_versions_brute_force(changes, keep_ties=False):
    """Return the expected versions as a multiset of (id, value, latest note, start, end) tuples."""
    versions = []
    for key, rows in groupby(
        sorted(changes, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        effective_rows = (
            list(rows) if keep_ties else list({row[1]: row for row in rows}.values())
        )
        runs = [list(run) for _, run in groupby(effective_rows, key=lambda row: row[3])]
        for run, next_run in pairwise([*runs, None]):
            versions.append(
                (key, run[0][3], run[-1][4], run[0][1], next_run and next_run[0][1])
            )
    return Counter(versions)


def test_histories_match_hand_computed_cases(spark):
    cases = {
        "change": ([("A", 1), ("B", 4)], [("A", 1, 4), ("B", 4, None)]),
        "repeat": ([("A", 1), ("A", 5)], [("A", 1, None)]),
        "late": (
            [("A", 1), ("A", 5), ("B", 3)],
            [("A", 1, 3), ("B", 3, 5), ("A", 5, None)],
        ),
        "nulls": (
            [(None, 1), ("A", 2), (None, 3), (None, 4)],
            [(None, 1, 2), ("A", 2, 3), (None, 3, None)],
        ),
        "tie": ([("B", 2), ("A", 2)], [("A", 2, None)]),
        None: ([("A", 1)], []),
    }
    changes_df = spark.createDataFrame(
        [
            (key, at, tie, value, 0)
            for key, (events, _) in cases.items()
            for tie, (value, at) in enumerate(events)
        ],
        CHANGES_SCHEMA,
    )
    history_df = scd2(
        changes_df, ["id"], "at", except_columns=["note"], tie_break=["tie"]
    )
    assert collect_row_multiset(history_df) == Counter(
        (key, *version) for key, (_, versions) in cases.items() for version in versions
    )
    latest_df = scd1(
        changes_df, ["id"], ["at", "tie"], except_columns=["at", "tie", "note"]
    )
    assert collect_row_multiset(latest_df) == collect_row_multiset(
        current_rows(history_df), "id", "value"
    )
    assert collect_row_multiset(
        as_of(history_df.filter("id = 'late'"), 3), "value"
    ) == {("B",): 1}
    assert [
        row.value
        for row in key_history(history_df.filter("id = 'late'"), ["id"]).collect()
    ] == ["A", "B", "A"]


@pytest.mark.parametrize("plan", ["of_short_keys", "of_tied_keys"])
def test_plans_for_bounded_keys_match_brute_force(spark, plan):
    changes = random_changes(1)
    detector = RunDetector(
        ["id"], ["at"], ["value"], ["value", "note"], ["note"], ["tie"]
    )
    assert collect_row_multiset(
        getattr(detector, plan)(spark.createDataFrame(changes, CHANGES_SCHEMA))
    ) == build_versions_brute_force(changes)


@pytest.mark.parametrize("tie_break", [["tie"], []], ids=["ties settled", "ties kept"])
@pytest.mark.parametrize("stretch_rows", [1, 2, 5, 1000])
def test_splitting_keys_into_chunks_matches_brute_force(spark, stretch_rows, tie_break):
    changes = random_changes(stretch_rows)
    detector = RunDetector(
        ["id"],
        ["at"] if tie_break else ["at", "tie"],
        ["value"],
        ["value", "note"],
        ["note"],
        tie_break,
    )
    actual_df = detector.of_long_keys(
        spark.createDataFrame(changes, CHANGES_SCHEMA), stretch_rows
    )
    assert collect_row_multiset(actual_df) == build_versions_brute_force(
        changes, keep_ties=not tie_break
    )


def test_hot_key_is_detected_and_split(spark):
    changes_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id AS at", "id div 7000 AS value"
    )
    by_key, by_time = measure_key_distributions(changes_df, ["key"], ["at"])
    assert (
        30_000 <= changes_df.filter(by_key.pieces(max_rows=10_000) > 1).count() < 30_100
    )
    assert by_time.pieces(max_rows=10_000) is None

    expected = collect_row_multiset(
        RunDetector(["key"], ["at"], ["value"], ["value"]).of_short_keys(changes_df)
    )
    assert collect_row_multiset(scd2(changes_df, ["key"], "at", ["value"])) == expected
    assert (
        collect_row_multiset(change_log(changes_df, ["key"], ["at"], ["value"]))
        == expected
    )


def test_change_log_keeps_zero_length_versions(spark):
    changes_df = spark.createDataFrame(
        [("k", 1, tie, value, 0) for tie, value in enumerate("ABBAB")], CHANGES_SCHEMA
    )
    log_df = change_log(changes_df, ["id"], ["at", "tie"], ["value"])
    assert collect_row_multiset(log_df, "value", "start_at", "end_at") == {
        ("A", 1, 1): 2,
        ("B", 1, 1): 1,
        ("B", 1, None): 1,
    }


def test_scd2_supports_struct_sequence_column(spark):
    changes_df = spark.createDataFrame(
        [("k", 1, 2, "B", 0), ("k", 1, 1, "A", 0)], CHANGES_SCHEMA
    )
    history_df = scd2(
        changes_df.withColumn("order", struct("at", "tie")), ["id"], "order", ["value"]
    )
    unpacked_df = unpack_bounds(history_df, "tie")
    assert collect_row_multiset(unpacked_df, "value", "valid_from", "valid_to") == {
        ("A", 1, 2): 1,
        ("B", 2, None): 1,
    }


def test_scd2_without_tracked_columns_has_one_version_per_key(spark):
    changes_df = spark.createDataFrame(random_changes(2), CHANGES_SCHEMA).select(
        "id", "at"
    )
    assert collect_row_multiset(scd2(changes_df, ["id"], "at")) == collect_row_multiset(
        first_seen(changes_df, ["id"], "at")
    )


def test_scd2_rejects_null_sequence(spark):
    with pytest.raises(PySparkException, match="at must not be null"):
        scd2(
            spark.createDataFrame([("k", None, 0, "A", 0)], CHANGES_SCHEMA),
            ["id"],
            "at",
            ["value"],
        ).collect()


def test_merge_versions_is_idempotent(spark):
    history_rows = [
        (1, "same", "A", 1, None),
        (2, "changed", "A", 1, None),
        (3, "stale", "A", 9, None),
    ]
    history_rows.append((4, "shut", "A", 1, 2))
    history_df = spark.createDataFrame(
        history_rows, "key bigint, id string, value string, start_at int, end_at int"
    )
    update_rows = [
        ("same", "A", 5),
        ("changed", None, 5),
        ("stale", "B", 5),
        ("shut", "A", 5),
        ("new", "A", 5),
    ]
    updates_df = spark.createDataFrame(update_rows, "id string, value string, at int")

    merged_df = merge_versions(history_df, updates_df, ["id"], ["value"], "at", "key")
    assert set(
        collect_row_multiset(
            merged_df.filter("action != 'kept'"), "id", "action", "end_at"
        )
    ) == {
        ("changed", "closed", 5),
        *((name, "inserted", None) for name in ("changed", "shut", "new")),
    }
    remerged_df = merge_versions(
        merged_df.drop("action"), updates_df, ["id"], ["value"], "at", "key"
    )
    assert collect_row_multiset(remerged_df) == collect_row_multiset(
        merged_df.withColumn("action", lit("kept"))
    )


def test_valid_versions_match_brute_force_on_inconsistent_history(spark):
    rng = random.Random(5)
    base_date = date(1968, 1, 1)
    history = []
    for key in range(150):
        start = base_date + timedelta(rng.randrange(0, 1500, 25))
        duration_days = rng.choice([None, -3, 0, 1, 15, 16, 17, 40, 511, 512, 513, 900])
        history.append(
            (
                key,
                key % 12,
                start,
                None if duration_days is None else start + timedelta(duration_days),
            )
        )
    facts = [
        (member_id, base_date + timedelta(days))
        for member_id in range(13)
        for days in range(-2, 1600)
    ]

    expected = Counter()
    for member_id, day in facts:
        matches = [
            (start, key)
            for key, dim_id, start, end in history
            if dim_id == member_id and start <= day < (end or date.max)
        ]
        expected.update([(member_id, day, max(matches)[1])] if matches else [])
    versions_df = spark.createDataFrame(
        history, "key bigint, id int, start_at date, end_at date"
    )
    orders_df = spark.createDataFrame(facts * 2, "id int, day date")
    actual_df = valid_versions(orders_df, versions_df, ["id"], "day", "key", "valid")
    assert collect_row_multiset(actual_df, "id", "day", "valid.key") == expected
