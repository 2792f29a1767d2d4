"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_table,
    capture_physical_plans,
    collect_row_multiset,
    measure_shuffle_bytes,
    using_settings,
)
from tillhouse.operators.expectations import Expectation, expect_or_drop
from tillhouse.operators.joins import join_dimension, join_with_prefilter
from tillhouse.operators.numbering import assign_identity, number_rows, running_total
from tillhouse.operators.profiling import duplicate_rows
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.runs import RunDetector
from tillhouse.plans.designs import DESIGNS, flag
from tillhouse.queries import aggregates, audits, dimensions, facts, ingestion, profiles
from tillhouse.sources.tables import read_table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        with using_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    return spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", "id AS at", "id % 5 AS value"
    )


@pytest.mark.parametrize("name", DESIGNS)
def test_cleaning_uses_single_scan_without_shuffle_or_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(
        DESIGNS[name].policy.silver(read_table(spark, sample_dir, "order_feed"))
    )
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python", plan)


@pytest.mark.parametrize("name", DESIGNS)
def test_rules_do_not_reparse_fields(spark, sample_dir, plan_of, name):
    plan = plan_of(
        DESIGNS[name].policy.silver(read_table(spark, sample_dir, "order_feed"))
    )
    assert "RLIKE" in plan and not re.search("(Filter|Generate).*RLIKE", plan)


@pytest.mark.parametrize("push_down", [True, False])
def test_downstream_filter_is_not_evaluated_on_dropped_rows(spark, push_down):
    valid_df = expect_or_drop(
        spark.range(3), [Expectation("positive", "id > 0")], push_down
    )
    assert collect_row_multiset(valid_df.filter("6 / id > 4")) == {(1,): 1}


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(aggregates.sales_by_category_month(spark, sample_dir))
    assert (
        "md5" not in plan
        and re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 7
    )
    plan = plan_of(profiles.profile_approx_quartiles(spark, sample_dir))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4
    assert "LessThanOrEqual(start_at,2024-06-01)" in plan_of(
        dimensions.customers_as_of(spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("job", "exchanges"),
    [(aggregates.customer_lifetime_value, 2), (aggregates.geo_sales, 4)],
)
def test_aggregate_dimension_joins_reuse_partitioning(
    spark, sample_dir, plan_of, job, exchanges
):
    assert plan_of(job(spark, sample_dir)).count("Exchange") == exchanges


@pytest.mark.parametrize("job", [facts.fact_keyed, audits.reconcile_totals])
def test_keyed_star_schema_scans_feed_once(spark, sample_dir, job):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans = capture_physical_plans(spark, lambda: job(spark, sample_dir).collect())
    assert sum(plan.count("order_feed.parquet") for plan in plans) == 1


def test_header_drift_does_not_restore_files(spark, sample_dir):
    plans = capture_physical_plans(
        spark, lambda: ingestion.header_drift(spark, sample_dir).collect()
    )
    assert plans and not any(
        re.search(r"MapInArrow|Scan text|Sort \(", plan) for plan in plans
    )


def test_skewed_product_with_distinct_load_times_spans_partitions(spark, skewed):
    columns = (
        "key AS product_id",
        "timestamp_micros(at) AS ingested_at",
        "value AS product_category",
        "0 AS row_hash",
    )
    with using_settings(spark, NO_COALESCE_CONF):
        versions_df = flag.PRODUCTS.build(skewed.selectExpr(*columns)).withColumn(
            "task", spark_partition_id()
        )
        rows_per_partition = collect_row_multiset(
            versions_df.filter("product_id = 7"), "task"
        )
    assert (
        rows_per_partition.total() > 29_000
        and max(rows_per_partition.values()) < 10_000
    )


def test_latest_per_key_applies_partial_group_limit_before_shuffle(skewed, plan_of):
    pre_shuffle_plan = plan_of(latest_per_key(skewed, ["key"], ["at"])).split(
        "Exchange"
    )[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_consecutive_windows_share_shuffle(skewed, plan_of):
    detector = RunDetector(["key"], ["at"], ["value"], ["value"], tie_break=["value"])
    df = skewed.withColumn("at", F.hash("at"))
    result_dfs = [
        detector.of_short_keys(df),
        detector.of_tied_keys(df),
        detector.of_long_keys(df, stretch_rows=100),
    ]
    assert [plan_of(result_df).count("Exchange") for result_df in result_dfs] == [
        1,
        2,
        4,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_join_spreads_duplicate_facts_across_partitions_without_broadcast(
    spark, how
):
    fact_df = spark.range(90_000, numPartitions=32).selectExpr(
        "element_at(array(7, NULL, id), int(id % 3) + 1) AS key"
    )
    dimension_df = spark.range(45_000).selectExpr("int(id) AS key", "id % 5 AS value")
    with using_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = join_dimension(fact_df, dimension_df, ["key"], how)
        rows_per_partition = [
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert_same_table(
            joined_df.toArrow(), fact_df.join(dimension_df, "key", how).toArrow()
        )
    assert max(rows_per_partition) < 30_000


def test_salting_preserves_column_pruning(spark, tmp_path, skewed, plan_of):
    skewed.write.parquet(f"{tmp_path}/facts")
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_dimension(
            spark.read.parquet(f"{tmp_path}/facts"),
            spark.range(10).toDF("key"),
            ["key"],
        )
        plan = plan_of(joined_df.select("value"))
    assert "_salt" in plan and "ReadSchema: struct<key:bigint,value:bigint>" in plan


@pytest.mark.parametrize(
    ("key_type", "is_hashed"), [("bigint", False), ("string", True)]
)
def test_join_keys_are_hash_prefixed_only_when_expensive_to_sort(
    spark, plan_of, key_type, is_hashed
):
    df = spark.range(10).select(col("id").cast(key_type).alias("key"))
    assert ("xxhash64" in plan_of(join_dimension(df, df, ["key"]))) == is_hashed


def test_bitmap_prefilter_avoids_column_name_collisions(spark):
    df = spark.range(4).selectExpr("id", "'a' AS _word", "'b' AS _bits")
    with using_settings(spark, NO_BROADCAST_CONF):
        assert collect_row_multiset(
            join_with_prefilter(df, spark.range(3), ["id"], "left_anti")
        ) == {(3, "a", "b"): 1}


def test_small_dimension_is_broadcast_without_salting(spark, skewed, plan_of):
    plan = plan_of(join_dimension(skewed, spark.range(10).toDF("key"), ["key"], "left"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    df = spark.range(1000).selectExpr("id", "id % 2 AS side")
    with using_settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(df, [desc("id")], "place")
        totals_df = running_total(df, ["id"], "id", "so_far", by=["side"])
        assert dict(numbered_df.select("id", "place").collect()) == {
            n: 1000 - n for n in range(1000)
        }
        assert dict(totals_df.select("id", "so_far").collect()) == {
            n: sum(range(n, -1, -2)) for n in range(1000)
        }


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumn("key", when(col("id") < 100, col("id") + 1))
    keys = dict(
        assign_identity(df, "key", ["id"], above=100).select("id", "key").collect()
    )
    assert len(set(keys.values())) == 20_000 and min(keys.values()) == 1
    assert all(keys[row_id] == row_id + 1 for row_id in range(100))
    assert (
        set(
            collect_row_multiset(
                assign_identity(df.repartition(5), "key", ["id"], above=100),
                "id",
                "key",
            )
        )
        == keys.items()
    )


def test_duplicate_detection_avoids_shuffling_unique_rows_without_broadcast(spark):
    df = spark.range(50_500).selectExpr(
        "sha2(string(nullif(id % 50000, 0)), 512) text", "id % 2 file", "id at"
    )
    duplicates = []
    with using_settings(spark, NO_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: duplicates.extend(
                duplicate_rows(df, ["text"], "file", "at").collect()
            ),
        )
    assert sorted(row[1:] for row in duplicates) == [
        (2, 1, at, at + 50_000) for at in range(500)
    ]
    assert shuffle_bytes < 30 * 50_500
