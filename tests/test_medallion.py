"""End-to-end pipeline tests on synthetic CSV files: incremental loads, failure recovery, full refreshes and the CLI."""

import os
import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import unix_seconds

from tests.awkward import SOUND
from tests.support import (
    HEADER,
    assert_same_table,
    make_order_csv_line,
    collect_row_multiset,
    run_sql,
)
from tillhouse.cli import main
from tillhouse.plans.bronze import BronzeValidationError
from tillhouse.plans.designs import DESIGNS
from tillhouse.plans.medallion import Target, Warehouse, run_medallion
from tillhouse.queries import aggregates_sql
from tillhouse.queries.warehouses_sql import STAR_TABLES
from tillhouse.sources.folders import Folder

SURROGATE_KEYS = {
    "dim_customer": ["customer_key"],
    "dim_product": ["product_key"],
    "fact_sales": ["customer_key", "product_key"],
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def target(tmp_path):
    return Target.prefixed(f"{tmp_path}/warehouse", tmp_path.name.lower())


def land(landing, file_name, *lines):
    (landing / file_name).write_text("\n".join([HEADER, *lines]), encoding="utf-8")


def random_lines(seed, count=80, **field_values):
    rng, field_values = random.Random(seed), {**SOUND, **field_values}
    return [
        make_order_csv_line(
            **{field: rng.choice(values) for field, values in field_values.items()}
        )
        for _ in range(count)
    ]


def row_counts(warehouse):
    return dict(warehouse.report().select("table_name", "row_count").collect())


def assert_gold_matches_full_build(spark, warehouse, folder):
    """Assert that the published gold tables match a full build, ignoring row/column order and surrogate key values."""
    pq.write_table(warehouse.read("bronze").toArrow(), folder / "order_feed.parquet")
    design = warehouse.design
    for table, spec in design.gold.items():
        sql = (
            getattr(aggregates_sql, table.upper())
            if spec.kind == "aggregate"
            else STAR_TABLES[design.name][table]
        )
        published = spark.table(f"{warehouse.target.gold}.{table}").toArrow()
        expected = run_sql(folder, sql)
        surrogate_key_cols = (
            SURROGATE_KEYS.get(table, []) if design.name == "keyed" else []
        )
        assert sorted(published.column_names) == sorted(
            [*expected.column_names, *surrogate_key_cols]
        )
        assert_same_table(published.select(expected.column_names), expected)


def get_published_dtypes(spark, target):
    tables = [
        (schema, row.tableName)
        for schema in target.schemas.values()
        for row in list_tables(spark, schema)
    ]
    return {name: spark.table(f"{schema}.{name}").dtypes for schema, name in tables}


def list_tables(spark, schema):
    return spark.sql(f"SHOW TABLES IN {schema}").collect()


@pytest.mark.parametrize("name", DESIGNS)
def test_gold_matches_full_build_after_initial_load_and_late_arriving_data(
    spark, tmp_path, landing, target, name
):
    land(landing, "first.csv", *random_lines(1))
    assert_gold_matches_full_build(
        spark, run_medallion(spark, str(landing), target, name), tmp_path
    )
    initial_dtypes = get_published_dtypes(spark, target)

    late_lines = random_lines(
        2, order_date=["2023-01-31", "2024-06-01", "2024-06-05", "2025-01-01"]
    )
    land(landing, "late.csv", *late_lines, *random_lines(1, count=2))
    os.utime(landing / "late.csv", (1_000_000, 1_000_000))
    assert_gold_matches_full_build(
        spark, run_medallion(spark, str(landing), target, name), tmp_path
    )
    assert (
        get_published_dtypes(spark, target) == initial_dtypes
        and spark.table(f"{target.silver}.silver").count() == 162
    )


@pytest.mark.parametrize(("ingested_at", "winner"), [("file", "CA"), ("load", "TX")])
def test_late_file_takes_precedence_only_when_ordered_by_load_time(
    spark, landing, target, ingested_at, winner
):
    options = [
        "--source",
        str(landing),
        "--design",
        "flag",
        "--ingested-at",
        ingested_at,
    ]
    for state, modified_at in (("CA", 2_000_000), ("TX", 1_000_000)):
        land(landing, f"{state}.csv", make_order_csv_line(state=state))
        os.utime(landing / f"{state}.csv", (modified_at, modified_at))
        main(["run", target.folder, *options, "--schemas", *target.schemas.values()])
    assert collect_row_multiset(
        spark.table(f"{target.gold}.dim_customer"), "state"
    ) == {(winner,): 1}
    file_times = collect_row_multiset(
        spark.table(f"{target.bronze}.bronze"), unix_seconds("source_file_modified_at")
    )
    assert file_times == {(1_000_000,): 1, (2_000_000,): 1}


def test_preview_returns_ten_bronze_rows(spark, landing, target):
    land(
        landing,
        "orders.csv",
        *(make_order_csv_line(transaction_id=str(i)) for i in range(25)),
    )
    warehouse = run_medallion(spark, str(landing), target, through="bronze")
    preview = collect_row_multiset(warehouse.preview())
    assert len(preview) == preview.total() == 10 and preview <= collect_row_multiset(
        warehouse.read("bronze")
    )


def test_recovers_from_failure_at_each_layer_without_data_loss_or_duplicates(
    spark, landing, target
):
    land(
        landing,
        "orders.csv",
        make_order_csv_line(),
        make_order_csv_line(),
        make_order_csv_line(quantity="0"),
    )
    write_text = Folder.write_text
    failure_points = [
        ("bronze", False),
        ("bronze", True),
        ("silver", False),
        ("fact_sales", True),
        ("sales_by_state_status", False),
    ]
    for table, fail_after_commit in failure_points:

        def inject_failure(folder, name, text):
            if fail_after_commit or not folder.path.endswith(table):
                write_text(folder, name, text)
            if folder.path.endswith(table):
                raise InterruptedError(f"stopped at {table}")

        with patch.object(Folder, "write_text", inject_failure), pytest.raises(
            Exception, match=f"stopped at {table}"
        ):
            run_medallion(spark, str(landing), target)

    warehouse = run_medallion(spark, str(landing), target)
    gold_counts = dict.fromkeys(warehouse.design.gold, 1)
    assert row_counts(warehouse) == {
        **gold_counts,
        "bronze": 3,
        "silver": 2,
        "fact_sales": 2,
    }
    failed_rules_df = warehouse.read("rule_counts").filter("failed_rows > 0")
    assert collect_row_multiset(
        failed_rules_df, "rule_name", "passed_rows", "failed_rows"
    ) == {("positive_quantity", 2, 1): 1}


def test_rerun_is_idempotent_and_restores_missing_catalog_entries(
    spark, landing, target
):
    assert set(row_counts(run_medallion(spark, str(landing), target)).values()) == {0}
    land(landing, "orders.csv", make_order_csv_line())
    slices_before = {
        name: table.slices
        for name, table in run_medallion(spark, str(landing), target).tables.items()
    }
    target.tear_down(spark)
    assert not spark.catalog.databaseExists(target.gold)

    assert {
        name: table.slices
        for name, table in run_medallion(spark, str(landing), target).tables.items()
    } == slices_before
    fact_table = f"{target.gold}.fact_sales"
    assert collect_row_multiset(spark.table(fact_table), "net_amount") == {(18,): 1}
    assert (
        spark.catalog.getTable(fact_table).description
        == DESIGNS["standard"].gold["fact_sales"].comment
    )
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {fact_table}").collect())["layer"] == "gold"
    )


def test_full_refresh_resets_state_and_allows_design_change(
    spark, tmp_path, landing, target
):
    land(landing, "trial.csv", make_order_csv_line(), make_order_csv_line())
    run_medallion(spark, str(landing), target, through="silver")
    new_landing = tmp_path / "replaced"
    new_landing.mkdir()
    land(new_landing, "real.csv", make_order_csv_line())
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_medallion(spark, f"{tmp_path}/mistyped", target, full_refresh=True)
    assert spark.table(f"{target.silver}.silver").count() == 2
    with pytest.raises(ValueError, match="full refresh"):
        run_medallion(spark, str(new_landing), target, "flag")

    warehouse = run_medallion(
        spark, str(new_landing), target, "flag", full_refresh=True, through="bronze"
    )
    assert row_counts(warehouse) == {"bronze": 1}
    assert not spark.catalog.tableExists(f"{target.silver}.silver")
    assert [folder.rsplit("/")[-1] for folder in warehouse.unused_folders()] == [
        "generation_1"
    ]


@pytest.mark.parametrize("design", ["standard", "strict", "lenient"])
def test_exceeding_malformed_row_threshold_blocks_silver_load(
    spark, landing, target, design
):
    land(landing, "orders.csv", make_order_csv_line(), "torn,line")
    for _ in range(2):
        with pytest.raises(
            BronzeValidationError, match="1 of 2 new rows are malformed"
        ):
            run_medallion(spark, str(landing), target, design, max_rescued_share=0.1)
    assert row_counts(Warehouse(spark, target)) == {"bronze": 2}
    warehouse = run_medallion(spark, str(landing), target, design, through="silver")
    assert row_counts(warehouse) == {"bronze": 2, "silver": 1}


def test_cli_builds_updates_and_tears_down_warehouse(
    spark, tmp_path, landing, target, capsys
):
    def run_cli(command, *options):
        main([command, target.folder, *options, "--schemas", *target.schemas.values()])
        return capsys.readouterr().out

    land(landing, "orders.csv", make_order_csv_line())
    assert "positive_price" in run_cli(
        "run", "--source", str(landing), "--through", "silver"
    )
    land(
        landing,
        "more.csv",
        *(make_order_csv_line(transaction_id=str(i)) for i in range(30)),
    )
    assert "sales_by_category_month" in run_cli("run", "--source", str(landing))
    assert spark.table(f"{target.gold}.fact_sales").count() == 31
    assert "rescued_count" in run_cli("inspect")
    sample_path = run_cli("sample", "--output", str(tmp_path), "--rows", "5").strip()
    assert spark.read.csv(sample_path, header=True).count() == 5
    assert "constant" in run_cli("profile", "--output", f"{tmp_path}/profile")
    assert run_cli("unused") == ""
    run_cli("tear-down")
    assert not spark.catalog.databaseExists(target.gold)
