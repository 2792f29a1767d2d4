"""Read a landing folder of CSV files with schema drift.

Spark's CSV reader maps fields by position, so a reordered header would silently swap values. This module reads files
as splittable text instead and joins each line to its own file's header. Regardless of the number of distinct headers,
two cheap scans find them and a third maps fields to columns. None of the scans sorts the lines.
Opening a small file costs more than reading it, so each micro-batch is checkpointed first and scanned from there.

Blank lines are skipped and multiline records are not supported. A file's first line is its header, whose names are
trimmed and lowercased. Values remain untrimmed strings; an empty or missing field is null.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    col,
    count,
    exists,
    explode,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    substr,
    to_json,
    transform,
    trim,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.feed import RAW_FIELDS
from tillhouse.functions.cleansing import empty_to_null
from tillhouse.functions.parsing import parse_csv_fields
from tillhouse.operators.joins import join_dimension, join_with_prefilter
from tillhouse.sources.folders import Folder
from tillhouse.sources.scans import create_file_stream_reader, small_file_scan_settings
from tillhouse.sources.scratch import pin, release_checkpoints
from tillhouse.sources.stored import SLICE_COLUMN

FILE_LINEAGE_COLUMNS = (
    "source_file",
    "source_file_modified_at",
    "source_file_size",
    "ingested_at",
)
RESCUE_COLUMNS = ("is_rescued", "rescued_data")
MALFORMED_COLUMN = "is_malformed"

_URI_SCHEME_PATTERN = r"^[^/]*/+"


@dataclass(frozen=True)
class ColumnLayout:
    """The string columns to extract from the files, and how to handle schema mismatches.

    ``evolve`` adds a column for every header name not in ``columns``. ``rescue`` flags a line and preserves it in full
    as JSON when its field count differs from its header's or it has a value in an unexpected column.
    ``mark_malformed`` only adds a flag for lines with a mismatched field count.
    """

    columns: Sequence[str] = RAW_FIELDS
    evolve: bool = False
    rescue: bool = False
    mark_malformed: bool = False


@dataclass(frozen=True)
class LandedFiles:
    """A set of CSV files, represented as ``headers`` (one row per file) and all their non-blank ``lines``."""

    headers: DataFrame
    lines: DataFrame

    def header_names(self) -> list[str]:
        """Return the sorted, distinct column names across all headers."""
        return sorted(
            name
            for (name,) in self.headers.select(explode("names")).distinct().collect()
        )

    def records(self, per_file_columns: dict[str, Column] | None = None) -> DataFrame:
        """Return data lines with parsed ``fields``, header metadata, and any extra columns computed once per file."""
        # Line numbers are not stable across scans, so drop every line equal to the header and add back all but one.
        copy_no = explode(sequence(lit(2), "header_copies")).alias("copy_no")
        repeats_df = self.headers.filter("header_copies > 1").select(
            "path", col("header").alias("line"), copy_no
        )
        lines_df = self.lines.select("path", "line").unionByName(
            repeats_df, allowMissingColumns=True
        )
        return (
            join_dimension(
                lines_df, self.headers.withColumns(per_file_columns or {}), ["path"]
            )
            .filter("line != header OR copy_no IS NOT NULL")
            .withColumn("fields", parse_csv_fields("line"))
        )

    def rows(self, layout: ColumnLayout) -> DataFrame:
        """Return one row per data line: the layout's columns mapped by header name, then lineage and rescue columns."""
        names = list(
            dict.fromkeys(
                [*layout.columns, *(self.header_names() if layout.evolve else ())]
            )
        )
        expected_names = lit(names).cast("array<string>")
        records_df = self.records(
            {
                "indexes": transform(
                    expected_names,
                    lambda name: array_position("names", name).cast("int") - 1,
                ),
                "unwanted": array_compact(
                    transform(
                        "names",
                        lambda name, index: when(
                            ~array_contains(expected_names, name), index
                        ),
                    )
                ),
                "width": size("names"),
            }
        )
        values = [
            empty_to_null(get("fields", get("indexes", position))).alias(
                column_name(name)
            )
            for position, name in enumerate(names)
        ]
        flags = (
            [(size("fields") != col("width")).alias(MALFORMED_COLUMN)]
            if layout.mark_malformed
            else []
        )
        return records_df.select(
            *values,
            *FILE_LINEAGE_COLUMNS,
            *(_rescue_columns() if layout.rescue else ()),
            *flags,
        )


@dataclass(frozen=True, eq=False)
class CsvFolder:
    """A landing folder of CSV files, read recursively.

    A row's ``source_file`` is its file's path relative to the folder, and ``ingested_at`` is the file's modification
    time, which makes rebuilds deterministic. Pass a ``clock`` column, such as the load time, to override it.

    For copies that have lost their original names and timestamps, a ``manifest`` maps each ``stored_as`` path to
    its ``source_file``, ``source_file_modified_at`` and ``source_file_size``. Files not in the manifest are ignored.
    A file in a Spark-style partition directory, ``stored_as=<path>``, is matched on that partition value.
    """

    path: str
    manifest: DataFrame | None = None
    clock: Column | None = None
    line_separator: str | None = None
    files_per_batch: int = 50_000

    def read(
        self, spark: SparkSession, layout: ColumnLayout = ColumnLayout()
    ) -> DataFrame:
        """Read the rows of all files currently in the folder."""
        return self.files(spark).rows(layout)

    def files(self, spark: SparkSession) -> LandedFiles:
        """Load the headers and lines of all files currently in the folder."""
        with small_file_scan_settings(spark):
            return self._take_apart(
                self._lines(spark.read), monotonically_increasing_id()
            )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the lines of unprocessed files. Pass each micro-batch to :meth:`rows`."""
        return self._lines(create_file_stream_reader(spark, self.files_per_batch))

    def rows(self, batch_df: DataFrame, layout: ColumnLayout) -> DataFrame:
        """Parse a micro-batch of :meth:`stream` into rows, reading its source files only once."""
        lines_df = pin(batch_df.withColumn("place", monotonically_increasing_id()))
        return self._take_apart(lines_df, col("place")).rows(layout)

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(
            self.path, lineSep=self.line_separator, recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_modification_time AS source_file_modified_at",
            "_metadata.file_size AS source_file_size",
            "_metadata.file_block_start AS split_start",
            "value AS line",
        )

    def _take_apart(self, lines_df: DataFrame, line_order: Column) -> LandedFiles:
        """Extract each file's header and non-blank lines. ``line_order`` orders the lines within each file split."""
        lines_df = lines_df.filter(trim("line") != "")
        hashed_df = lines_df.withColumn("line_hash", xxhash64("line"))
        # Aggregate the fixed-width hash, because aggregating the string itself would sort every line.
        header_hashes_df = pin(
            hashed_df.withColumn("place", line_order)
            .groupBy("path", "split_start")
            .agg(min_by("line_hash", "place").alias("line_hash"))
            .groupBy("path")
            .agg(min_by("line_hash", "split_start").alias("line_hash"))
        )
        headers_df = (
            join_with_prefilter(
                hashed_df, header_hashes_df, ["path", "line_hash"], "left_semi"
            )
            .groupBy(
                "path",
                "source_file_size",
                "source_file_modified_at",
                col("line").alias("header"),
            )
            .agg(count("*").alias("header_copies"))
            .withColumn("names", parse_header_names("header"))
            .withColumn(
                "source_file",
                _relative_file_path(Folder(lines_df.sparkSession, self.path).uri),
            )
        )
        if self.manifest is not None:
            stored_as = regexp_replace("source_file", "^stored_as=([^/]+)/.*", "$1")
            keyed_headers_df = headers_df.withColumn("stored_as", stored_as).drop(
                *FILE_LINEAGE_COLUMNS
            )
            headers_df = keyed_headers_df.join(self.manifest, "stored_as").drop(
                "stored_as"
            )
        ingested_at = (
            col("source_file_modified_at") if self.clock is None else self.clock
        )
        headers_df = pin(headers_df.withColumn("ingested_at", ingested_at))
        release_checkpoints(header_hashes_df)
        return LandedFiles(headers_df, lines_df)


def parse_header_names(header_column: str) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return transform(parse_csv_fields(header_column), lambda name: lower(trim(name)))


def column_name(header_name: str) -> str:
    """Return the output column name for a header name, adding a prefix if it is empty or reserved by the loader."""
    reserved = (
        "",
        SLICE_COLUMN,
        *FILE_LINEAGE_COLUMNS,
        *RESCUE_COLUMNS,
        MALFORMED_COLUMN,
    )
    return (
        f"_csv_{header_name}"
        if header_name in reserved or header_name.startswith("_csv_")
        else header_name
    )


def _relative_file_path(folder_uri: str) -> Column:
    """Return the file path relative to the folder, or the full path if the source is a glob or a single file."""
    prefix = re.sub(_URI_SCHEME_PATTERN, "", folder_uri.rstrip("/") + "/")
    decoded_uri = url_decode(replace("path", lit("+"), lit("%2B")))
    path = regexp_replace(decoded_uri, _URI_SCHEME_PATTERN, "")
    return when(path.startswith(prefix), substr(path, lit(len(prefix) + 1))).otherwise(
        decoded_uri
    )


def _rescue_columns() -> list[Column]:
    field_count = size("fields")
    reason = (
        when(field_count > col("width"), "too many fields")
        .when(field_count < col("width"), "too few fields")
        .when(
            exists("unwanted", lambda index: get("fields", index) != ""),
            "unexpected column",
        )
    )
    rescued_json = to_json(struct(reason.alias("reason"), "header", "line"))
    return [
        reason.isNotNull().alias("is_rescued"),
        when(reason.isNotNull(), rescued_json).alias("rescued_data"),
    ]
