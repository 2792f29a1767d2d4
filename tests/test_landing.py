"""Tests for ingesting CSV files from disk, using synthetic data that includes deliberately malformed records."""

import gzip
import json
import os
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id, unix_seconds

from tests.support import (
    NO_BROADCAST_CONF,
    capture_physical_plans,
    collect_row_multiset,
    using_settings,
)
from tillhouse.sources.archive import restore_files
from tillhouse.sources.inference import infer_types, apply_inferred_types
from tillhouse.sources.landing import CsvFolder, ColumnLayout
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.tables import SCHEMAS
from tillhouse.streaming.ingest import ingest_new_files

TWO_COLUMN_LAYOUT = ColumnLayout(columns=["a", "b"], rescue=True)


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone"
    (folder / "sub").mkdir(parents=True)
    return folder


def ingest(spark, landing, layout):
    bronze = StoredTable(spark, f"{landing.parent}/bronze")
    ingest_new_files(
        CsvFolder(str(landing)), layout, bronze, f"{landing.parent}/checkpoint"
    )
    return bronze


def test_fields_are_mapped_by_per_file_header(spark, landing):
    (landing / "plain.csv").write_text('a,b\n1," x, ""y"""\n\na,b\n')
    (landing / "windows.csv").write_bytes(b"\xef\xbb\xbf B ,A\r\nz,2\r\n")
    (landing / "sub" / "packed +é.csv.gz").write_bytes(
        gzip.compress(b"  \na,a\n3,ignored")
    )
    (landing / "header_only.csv").write_text("a,b\n")
    (landing / "empty.csv").touch()
    df = CsvFolder(str(landing)).read(spark, TWO_COLUMN_LAYOUT)
    assert set(
        collect_row_multiset(df, "source_file", "a", "b", "is_rescued").items()
    ) == {
        (("plain.csv", "1", ' x, "y"', False), 1),
        (("plain.csv", "a", "b", False), 1),
        (("windows.csv", "2", "z", False), 1),
        (("sub/packed +é.csv.gz", "3", None, False), 1),
    }


def test_rows_include_source_file_metadata(spark, landing):
    (landing / "f.csv").write_text("a\n1\n")
    os.utime(landing / "f.csv", (1_000_000, 1_000_000))
    lineage = [
        unix_seconds("source_file_modified_at"),
        "source_file_size",
        unix_seconds("ingested_at"),
    ]
    assert collect_row_multiset(CsvFolder(str(landing)).read(spark), *lineage) == {
        (1_000_000, 4, 1_000_000): 1
    }
    ingested_at = lit(datetime.fromtimestamp(5, UTC))
    assert collect_row_multiset(
        CsvFolder(str(landing), clock=ingested_at).read(spark), *lineage
    ) == {(1_000_000, 4, 5): 1}


def test_glob_pattern_filters_files_and_records_full_paths(spark, landing):
    for name in ("f.csv", "notes.txt"):
        (landing / name).write_text("a\n1\n")
    ((name,),) = collect_row_multiset(
        CsvFolder(f"{landing}/*.csv").read(spark), "source_file"
    )
    assert name.endswith(f"{landing}/f.csv")


def test_malformed_lines_are_rescued_with_reason(spark, landing):
    (landing / "f.csv").write_text('a,b,c\n1,x,\n2,x,""\n3,x,new\n4,x\n5,x,,\n')
    rows = {
        row.a: row for row in ingest(spark, landing, TWO_COLUMN_LAYOUT).read().collect()
    }
    rescued = {
        a: json.loads(row.rescued_data) for a, row in rows.items() if row.is_rescued
    }
    assert {a: (data["reason"], data["line"]) for a, data in rescued.items()} == {
        "3": ("unexpected column", "3,x,new"),
        "4": ("too few fields", "4,x"),
        "5": ("too many fields", "5,x,,"),
    }
    assert [row.b for row in rows.values()] == ["x"] * 5


def test_only_header_is_dropped_when_file_spans_partitions(spark, landing):
    (landing / "big.csv").write_text(
        "\n" * 3000 + "b,a\n" + "".join(f"x,{n}\nb,a\n" for n in range(2000))
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        bronze_df = ingest(spark, landing, TWO_COLUMN_LAYOUT).read()
    assert len(bronze_df.inputFiles()) > 5
    assert collect_row_multiset(bronze_df, "a") == {
        ("a",): 2000,
        **{(str(n),): 1 for n in range(2000)},
    }


def test_incremental_ingest_loads_each_file_once_and_evolves_schema(spark, landing):
    layout = ColumnLayout(columns=["a"], evolve=True)
    assert ingest(spark, landing, layout).read().isEmpty()
    (landing / "first.csv").write_text("a\n1\n1\n")
    ingest(spark, landing, layout)
    (landing / "years_late.csv").write_text("unit.size,a,source_file\nXL,2,theirs\n")
    os.utime(landing / "years_late.csv", (1_000_000, 1_000_000))
    bronze = ingest(spark, landing, layout)
    stored_rows = collect_row_multiset(
        bronze.read(), "a", "`unit.size`", "_csv_source_file"
    )
    assert stored_rows == {("1", None, None): 2, ("2", "XL", "theirs"): 1}
    assert ingest(spark, landing, layout).slices == bronze.slices


def test_ingest_into_existing_table_fails_without_checkpoint(spark, landing):
    (landing / "first.csv").write_text("a,b\n1,2\n")
    bronze = ingest(spark, landing, TWO_COLUMN_LAYOUT)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        ingest_new_files(
            CsvFolder(str(landing)),
            TWO_COLUMN_LAYOUT,
            bronze,
            f"{landing.parent}/another_checkpoint",
        )


def test_ingests_very_wide_file_alongside_regular_file(spark, landing):
    columns = [f"c{i}" for i in range(2001)]
    (landing / "wide.csv").write_text(
        ",".join(columns) + "\n" + ",".join(columns).upper()
    )
    (landing / "sound.csv").write_text("a\n1\n")
    bronze_df = ingest(spark, landing, ColumnLayout(columns=["a"], evolve=True)).read()
    assert set(columns) < set(bronze_df.columns)
    assert collect_row_multiset(bronze_df, "a", "c2000") == {
        ("1", None): 1,
        (None, "C2000"): 1,
    }


def test_header_detection_does_not_sort(spark, landing):
    (landing / "f.csv").write_text("a,b\n1,2\n")
    plans = capture_physical_plans(
        spark, lambda: ingest(spark, landing, TWO_COLUMN_LAYOUT)
    )
    assert len(plans) > 2 and not any(
        re.search(r"\bSort(Aggregate)? \(", plan) for plan in plans
    )


def test_header_join_avoids_skew_on_large_file_without_broadcast(spark, landing):
    (landing / "huge.csv").write_text("a,b\n" + "1,same\n" * 60_000)
    settings = {
        "spark.sql.files.maxPartitionBytes": "10000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, {**NO_BROADCAST_CONF, **settings}):
        rows_per_partition = collect_row_multiset(
            CsvFolder(str(landing)).read(spark, TWO_COLUMN_LAYOUT), spark_partition_id()
        )
    assert (
        rows_per_partition.total() == 60_000
        and max(rows_per_partition.values()) < 20_000
    )


def test_restores_archive_to_hadoop_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archive.link./store", tmp_path.as_uri()
    )
    files_df = spark.createDataFrame(
        [("f.csv", datetime.fromtimestamp(5, UTC), 9)], SCHEMAS["landing_files"]
    )
    lines = [
        ("f.csv", 1, " "),
        ("f.csv", 2, "b,a"),
        ("f.csv", 3, "x,1"),
        ("f.csv", 90_000, "y,2"),
    ]
    folder = restore_files(
        files_df,
        spark.createDataFrame(lines, SCHEMAS["landing_lines"]),
        "viewfs://archive/store",
    )
    restored = collect_row_multiset(
        folder.read(spark, TWO_COLUMN_LAYOUT), "a", "b", "source_file"
    )
    assert restored == {("1", "x", "f.csv"): 1, ("2", "y", "f.csv"): 1}


def test_types_are_inferred_from_every_value_and_applied(spark, landing):
    (landing / "1.csv").write_text(
        "id,price,day,code,age\n" + "1,2,2024-02-29,3,4\n" * 500 + "malformed\n"
    )
    (landing / "2.csv").write_text(
        "id,price,day,code,none\n+2,9223372036854775808,,NaN,\n"
    )
    files = CsvFolder(str(landing)).files(spark)
    types_df = infer_types(files, hints={"age": "string"})
    first_file_types = {
        row.column_name: (row.file_type, row.table_type)
        for row in types_df.filter("value_count > 1").collect()
    }
    assert first_file_types == {
        "id": ("BIGINT", "BIGINT"),
        "price": ("BIGINT", "DOUBLE"),
        "day": ("DATE", "DATE"),
        "code": ("BIGINT", "STRING"),
        "age": ("STRING", "STRING"),
    }
    assert collect_row_multiset(
        apply_inferred_types(files, types_df),
        "id",
        "price",
        "day",
        "code",
        "is_rescued",
    ) == {
        (1, 2.0, date(2024, 2, 29), "3", False): 500,
        (2, 2.0**63, None, "NaN", False): 1,
        (None, None, None, None, True): 1,
    }
