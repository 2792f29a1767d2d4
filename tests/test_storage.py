"""Tests for stored tables, the catalog, scratch storage and exports."""

from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, udf

from tests.support import NO_BROADCAST_CONF, collect_row_multiset, using_settings
from tillhouse.operators import dealing
from tillhouse.sources.catalog import (
    create_schemas,
    drop_schemas,
    materialize,
    publish_table,
)
from tillhouse.sources.export import export_sample, read_export
from tillhouse.sources.folders import Folder
from tillhouse.sources.layout import cluster_by_range, derive_clustered
from tillhouse.sources.scratch import (
    cleaning_up,
    pin,
    run_and_checkpoint,
    checkpoint_concurrently,
    release_checkpoints,
    new_scratch_path,
)
from tillhouse.sources.stored import StoredTable


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            table.read().selectExpr(
                "if(id < 2, id, raise_error('stopped midway')) AS id"
            )
        )
    reopened = StoredTable(spark, str(tmp_path))
    assert collect_row_multiset(reopened.read()) == collect_row_multiset(spark.range(3))
    assert len(reopened.superseded_folders()) == 1


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    table = StoredTable(spark, str(tmp_path))
    original_slice = table.slices[0]
    for _ in range(2):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert collect_row_multiset(table.read()) == {(2,): 1}
    assert table.superseded_folders() == [original_slice]


def test_conflicting_write_to_same_version_fails(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.append(spark.range(1), 1)
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5), 1)


def test_republishing_exposes_appended_rows_and_new_columns(spark, tmp_path):
    folder = tmp_path / "o'brien's tables"
    create_schemas(spark, ["appended"], str(folder))
    table = StoredTable(spark, f"{folder}/table")
    table.append(spark.range(1), 1)
    publish_table(table, "appended", "numbers", "It's growing", {"layer": "bronze"})
    table.append(spark.range(1, 2).withColumn("new.column", lit("x")), 2)
    assert collect_row_multiset(spark.table("appended.numbers")) == {(0,): 1}
    publish_table(table, "appended", "numbers", "It's growing", {"layer": "bronze"})
    assert collect_row_multiset(spark.table("appended.numbers")) == {
        (0, None): 1,
        (1, "x"): 1,
    }
    table.append(spark.range(2, 3), 3)
    publish_table(table, "appended", "numbers", "It's growing", {"layer": "bronze"})
    assert collect_row_multiset(spark.table("appended.numbers")) == {
        (0, None): 1,
        (1, "x"): 1,
        (2, None): 1,
    }
    assert spark.catalog.getTable("appended.numbers").description == "It's growing"


def test_teardown_is_idempotent_and_preserves_data_and_unowned_tables(spark, tmp_path):
    spark.sql("CREATE SCHEMA theirs")
    schemas = ["theirs", "ours", "shared"]
    for _ in range(2):
        create_schemas(spark, schemas, f"{tmp_path}/schemas")
    spark.range(1).write.saveAsTable("shared.precious")
    for schema in schemas:
        assert (
            materialize(
                spark.range(2), f"{tmp_path}/rows", schema, "numbers", "", {}
            ).count()
            == 2
        )
    with pytest.raises(ValueError, match="someone else"):
        materialize(spark.range(2), f"{tmp_path}/rows", "shared", "precious", "", {})

    for _ in range(2):
        drop_schemas(spark, schemas)
    assert [spark.catalog.databaseExists(schema) for schema in schemas] == [
        True,
        False,
        True,
    ]
    assert (
        not spark.catalog.tableExists("shared.numbers")
        and spark.table("shared.precious").count() == 1
    )
    assert StoredTable(spark, f"{tmp_path}/rows").read().count() == 2


def test_cluster_by_range_writes_sorted_ranges_and_splits_hot_key(spark, tmp_path):
    df = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 50, pmod(hash(id), 100)) AS day"
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cluster_by_range(df, ["day"]).write.parquet(f"{tmp_path}/rows")
    days_per_file = [
        pq.read_table(path)["day"].to_pylist()
        for path in sorted(tmp_path.glob("rows/*.parquet"))
    ]
    assert all(days == sorted(days) and len(days) < 2000 for days in days_per_file)
    assert all(
        previous[-1] <= current[0] for previous, current in pairwise(days_per_file)
    )


def test_derive_clustered_transforms_large_source_once_and_splits_hot_key(
    spark, tmp_path
):
    udf_calls = spark.sparkContext.accumulator(0)

    def compute_day(row_id):
        udf_calls.add(1)
        return row_id % 101 or None if row_id % 2 else 50

    def add_day_column(df):
        return df.withColumn("day", udf(compute_day, "int")("id"))

    with using_settings(spark, NO_BROADCAST_CONF), patch.object(
        dealing, "_VALUES_PER_TASK", 8000
    ):
        derive_clustered(
            spark.range(40_000, numPartitions=32), add_day_column, ["day"]
        ).write.parquet(f"{tmp_path}/rows")
        assert derive_clustered(spark.range(0), add_day_column, ["day"]).collect() == []
    assert udf_calls.value < 60_000
    assert collect_row_multiset(spark.read.parquet(f"{tmp_path}/rows")) == {
        (n, compute_day(n)): 1 for n in range(40_000)
    }
    days_per_file = [
        pq.read_table(path)["day"].fill_null(0).to_pylist()
        for path in sorted(tmp_path.glob("rows/*.parquet"))
    ]
    assert all(days == sorted(days) and len(days) < 10_000 for days in days_per_file)
    assert all(
        previous[-1] <= current[0] for previous, current in pairwise(days_per_file)
    )


def test_checkpoints_use_shared_dir_and_are_released_on_scope_exit(spark):
    outer_df = pin(spark.range(1))
    with cleaning_up(spark):
        path = Path(
            checkpoint_concurrently(spark.range(1))[0]
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists() and outer_df.count() == 1


def test_job_keeps_only_its_result_and_release_ignores_non_checkpoints(
    spark, scratch_dir
):
    result_df = run_and_checkpoint(
        spark, lambda: pin(pin(spark.range(3)).filter("id > 0"))
    )
    (folder,) = scratch_dir.iterdir()
    release_checkpoints(spark.read.parquet(str(folder)))
    assert result_df.count() == 2
    release_checkpoints(result_df)
    assert not folder.exists()


def test_cluster_rejects_local_dir_not_shared_with_executors(spark, scratch_dir):
    with patch.object(spark.sparkContext, "master", "yarn"):
        with patch.object(Folder, "names", lambda _: ["_SUCCESS"]), pytest.raises(
            RuntimeError, match="not all exec"
        ):
            new_scratch_path(spark, "own disks")
        assert new_scratch_path(spark, "mounted").startswith(str(scratch_dir))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(spark, master):
    sc = spark.sparkContext
    with patch.object(spark.conf, "get", return_value=None), patch.object(
        sc, "getCheckpointDir", lambda: None
    ):
        assert Path(new_scratch_path(spark, "local")).parent.is_dir()
        with patch.object(sc, "master", master), pytest.raises(
            RuntimeError, match="spark.checkpoint.dir"
        ):
            new_scratch_path(spark, "remote")


def test_export_round_trips_and_overwrites_only_previous_export(spark, tmp_path):
    texts = ['a, "b"', " padded\t", "C:\\dir\\", "two\nlines", "#é🎁", "", None]
    timestamp = datetime(2024, 11, 3, 8, 30, 0, 123_456, UTC)
    rows = [(text, n, timestamp) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, n int, at timestamp")
    (tmp_path / "notes.txt").touch()
    export_sample(df, ["n"], 2, str(tmp_path))
    with using_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        path = export_sample(df, ["n"], 100, str(tmp_path))
    assert collect_row_multiset(
        read_export(spark, path, df.schema)
    ) == collect_row_multiset(df.replace("", None))
    assert (tmp_path / "notes.txt").exists()
