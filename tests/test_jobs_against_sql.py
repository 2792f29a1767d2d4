"""Tests that each built-in job matches its reference SQL in rows, column names and types."""

import inspect
from importlib import import_module

import pyarrow.compute as pc
import pytest

from tests.support import assert_same_table, run_sql
from tillhouse.queries import (
    aggregates,
    aggregates_sql,
    dimensions,
    dimensions_sql,
    facts,
    facts_sql,
    ingestion,
    ingestion_sql,
    streams,
    streams_sql,
)

JOB_MODULES = (
    "cleaning",
    "dimensions",
    "facts",
    "aggregates",
    "audits",
    "profiles",
    "ingestion",
    "streams",
    "warehouses",
)
SAMPLE_DATA_JOB_PATTERNS = (
    "typed_feed",
    "silver_",
    "sales_by_",
    "point_in_time",
    "medallion_standard",
)


def find_jobs_with_sql():
    """Yield a test case for each job whose uppercased name is defined in the matching ``_sql`` module."""
    for module_name in JOB_MODULES:
        job_module, sql_module = (
            import_module(f"tillhouse.queries.{name}")
            for name in (module_name, f"{module_name}_sql")
        )
        for name, job in inspect.getmembers(job_module, inspect.isfunction):
            if job.__module__ == job_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


def distinct(table, *columns):
    return table.group_by(list(columns)).aggregate([]).num_rows


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_sql_and_leaves_no_intermediate_data(
    spark, job, sql, data_dir, scratch_dir
):
    assert_same_table(job(spark, data_dir).toArrow(), run_sql(data_dir, sql))
    assert [*scratch_dir.glob("pinned_*"), *scratch_dir.glob("landing_*")] == []


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        case
        for case in find_jobs_with_sql()
        if case.id.startswith(SAMPLE_DATA_JOB_PATTERNS)
    ],
)
def test_job_matches_sql_on_sample_data(spark, job, sql, sample_dir):
    assert_same_table(job(spark, sample_dir).toArrow(), run_sql(sample_dir, sql))


@pytest.mark.parametrize(
    ("job", "key", "sql"),
    [
        (
            dimensions.dim_customer_history,
            "customer_key",
            dimensions_sql.CUSTOMER_VERSIONS,
        ),
        (
            dimensions.dim_product_history,
            "product_key",
            dimensions_sql.PRODUCT_VERSIONS,
        ),
        (
            streams.stream_customer_history,
            "customer_key",
            streams_sql.CUSTOMER_VERSIONS_AFTER_ARRIVALS,
        ),
    ],
    ids=["customers", "products", "streamed customers"],
)
def test_keyed_history_matches_sql_and_has_unique_positive_keys(
    spark, job, key, sql, data_dir
):
    versions = job(spark, data_dir).toArrow()
    assert_same_table(versions.drop_columns(key), run_sql(data_dir, sql))
    assert distinct(versions, key) == versions.num_rows
    assert all(surrogate_key > 0 for surrogate_key in versions[key].to_pylist())


def test_change_feed_matches_sql_and_has_one_key_per_version(spark, data_dir):
    changes = streams.customer_change_feed(spark, data_dir).toArrow()
    assert_same_table(
        changes.drop_columns("customer_key"),
        run_sql(data_dir, streams_sql.CUSTOMER_CHANGES_BY_RUN),
    )
    version_count = distinct(changes, "customer_id", "start_at")
    assert (
        distinct(changes, "customer_key")
        == distinct(changes, "customer_key", "customer_id", "start_at")
        == version_count
    )


def test_merge_preserves_existing_keys_and_assigns_higher_keys_to_new_versions(
    spark, data_dir
):
    merged = dimensions.merge_customer_versions(spark, data_dir).toArrow()
    assert_same_table(
        merged.drop_columns("customer_key"),
        run_sql(data_dir, dimensions_sql.MERGED_CUSTOMER_VERSIONS),
    )
    assert distinct(merged, "customer_key") == merged.num_rows
    max_key = pc.max(merged["stored_key"]).as_py() or 0
    for row in merged.to_pylist():
        assert (
            row["customer_key"] > max_key
            if row["stored_key"] is None
            else row["customer_key"] == row["stored_key"]
        )


def test_keyed_fact_references_current_dimension_versions(spark, data_dir):
    sales = facts.fact_keyed(spark, data_dir).toArrow()
    expected = run_sql(data_dir, facts_sql.FACTS_WITH_CURRENT_VERSIONS)
    assert_same_table(sales.drop_columns(["customer_key", "product_key"]), expected)
    for name, history_job in [
        ("customer", dimensions.dim_customer_history),
        ("product", dimensions.dim_product_history),
    ]:
        current_keys = dict(
            history_job(spark, data_dir)
            .filter("end_at IS NULL")
            .select(f"{name}_id", f"{name}_key")
            .collect()
        )
        assert [
            current_keys[natural_key] for natural_key in sales[f"{name}_id"].to_pylist()
        ] == sales[f"{name}_key"].to_pylist()


def test_rescue_ingest_has_rescued_data_exactly_on_flagged_rows(spark, data_dir):
    bronze = ingestion.bronze_rescue_ingest(spark, data_dir).toArrow()
    assert_same_table(
        bronze.drop_columns("rescued_data"),
        run_sql(data_dir, ingestion_sql.BRONZE_WITH_RESCUE_FLAG),
    )
    assert (
        bronze["rescued_data"].is_valid().to_pylist()
        == bronze["is_rescued"].to_pylist()
    )


def test_backtest_holdout_error_is_within_tolerance_of_linear_baseline(spark, data_dir):
    backtest = aggregates.revenue_forecast_backtest(spark, data_dir).toArrow()
    expected = run_sql(data_dir, aggregates_sql.HELD_OUT_REVENUE_AND_BASELINE)
    assert_same_table(backtest.drop_columns("forecast_net"), expected)

    def compute_l2_error(prediction_col):
        return (
            sum(
                (row[prediction_col] - float(row["actual_net"])) ** 2
                for row in backtest.to_pylist()
            )
            ** 0.5
        )

    assert all(forecast >= 0 for forecast in backtest["forecast_net"].to_pylist())
    assert compute_l2_error("forecast_net") <= 1.05 * compute_l2_error("baseline_net")
