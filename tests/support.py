"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import xxhash

from tillhouse.feed import FEED_SCHEMA, RAW_FIELDS
from tillhouse.sources.tables import SCHEMAS

# A synthetic order that passes validation under every policy.
VALID_ORDER = {
    "transaction_id": "1001",
    "order_date": "2024-03-05",
    "ship_date": "2024-03-08",
    "customer_id": "CUST1",
    "customer_age": "34",
    "gender": "F",
    "product_id": "PROD1",
    "product_category": "Sports",
    "quantity": "2",
    "unit_price": "10.00",
    "discount_pct": "10",
    "city": "Mossvane",
    "state": "CA",
    "payment_type": "Card",
    "order_status": "Delivered",
    "ingestion_date": "2024-03-10",
    "source_file": "first.csv",
    "ingested_at": datetime(2024, 3, 10, 2, tzinfo=UTC),
}
HEADER = ",".join(RAW_FIELDS)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def order(**overrides):
    """Return a copy of VALID_ORDER with the given fields overridden."""
    return {**VALID_ORDER, **overrides}


def make_order_csv_line(fields=RAW_FIELDS, **overrides):
    """Return VALID_ORDER as a CSV line, with the given overrides applied."""
    return ",".join(order(**overrides)[name] or "" for name in fields)


def create_feed_df(spark, *orders):
    return spark.createDataFrame(list(orders), FEED_SCHEMA).coalesce(2)


def collect_row_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


@contextmanager
def using_settings(spark, settings):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def capture_spark_events(spark, action):
    """Run an action and return the events written to Spark's event log during its execution."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def wait_and_get_log_size():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    start_offset = wait_and_get_log_size()
    action()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        lines = log_file.read(wait_and_get_log_size() - start_offset).split(b"\n")[:-1]
    return [json.loads(line) for line in lines if line.startswith(b'{"Event"')]


def capture_task_metrics(spark, action):
    return [
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]


def measure_shuffle_bytes(spark, action):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in capture_task_metrics(spark, action)
    )


def capture_physical_plans(spark, action):
    """Run an action and return the initial physical plan of each query it executes."""
    with using_settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        start_events = [
            event
            for event in capture_spark_events(spark, action)
            if event["Event"].endswith("SQLExecutionStart")
        ]
    return [event["physicalPlanDescription"] for event in start_events]


def run_sql(data_dir, sql):
    """Run a SQL statement in DuckDB against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.create_function("xxh64", signed_xxh64, ["VARCHAR"], "BIGINT")
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def signed_xxh64(text):
    return int.from_bytes(xxhash.xxh64(text.encode(), seed=42).digest(), signed=True)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have equal columns, types and rows, ignoring row order. Doubles use a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == "double"
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == {
            name: actual_row[name] if _is_close(actual_row[name], value) else value
            for name, value in expected_row.items()
        }


def _is_close(actual, expected):
    both_doubles = isinstance(actual, float) and isinstance(expected, float)
    return both_doubles and math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
