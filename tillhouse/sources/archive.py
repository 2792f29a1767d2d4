"""Restore archived landing files to a CSV folder from a file listing and a table of lines."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    sha1,
    substring_index,
    trim,
    zeroifnull,
)

from tillhouse.operators.joins import join_with_prefilter
from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import CsvFolder, parse_header_names
from tillhouse.sources.scratch import pin

# Bounds on the number of lines per part when splitting a large file.
_MIN_LINES_PER_PART = 5_000
_MAX_LINES_PER_PART = 1_000_000


def restore_files(
    listing_df: DataFrame, lines_df: DataFrame, target: str | CsvFolder
) -> CsvFolder:
    """Write the listed files to a new or previously restored folder and return it with its manifest.

    ``listing_df`` has ``file_name``, ``modified_at`` and ``size_bytes``; ``lines_df`` has ``file_name``, ``line_no``
    and ``line_text``. A large file is split into parts that each repeat its header, so no single task writes all of
    it. The manifest maps each part to the original file's name, modification time and size.
    """
    path, prev_manifest = (
        (target, None) if isinstance(target, str) else (target.path, target.manifest)
    )
    folder = Folder(listing_df.sparkSession, path)
    folder.create()

    line_count, max_line_no = lines_df.agg(
        count("*"), zeroifnull(F.max(F.abs("line_no")))
    ).first()
    target_lines_per_part = line_count // (
        4 * lines_df.sparkSession.sparkContext.defaultParallelism
    )
    lines_per_part = min(
        max(target_lines_per_part, _MIN_LINES_PER_PART), _MAX_LINES_PER_PART
    )
    parts_df = lines_df.join(listing_df, "file_name", "left_semi").withColumn(
        "part", expr(f"line_no div {lines_per_part}")
    )
    if max_line_no >= lines_per_part:
        part_starts_df = parts_df.groupBy("file_name", "part").agg(
            F.min("line_no").alias("opening")
        )
        repeated_headers_df = part_starts_df.join(
            _get_header_lines(lines_df), "file_name"
        ).filter("line_no < opening")
        parts_df = parts_df.unionByName(repeated_headers_df.drop("opening"))
    part_name = concat(
        sha1("file_name"), lit("-"), col("part").cast("string"), lit(".csv")
    )
    partitioned_df = parts_df.select(
        part_name.alias("stored_as"), "line_no", "line_text"
    ).repartition("stored_as")
    written_df = _write_files(
        partitioned_df.sortWithinPartitions("stored_as", "line_no").drop("line_no"),
        folder.uri,
    )
    manifest = pin(
        written_df.join(
            listing_df, substring_index("stored_as", "-", 1) == sha1("file_name")
        ).selectExpr(
            "stored_as",
            "file_name AS source_file",
            "modified_at AS source_file_modified_at",
            "size_bytes AS source_file_size",
        )
    )
    return CsvFolder(
        path,
        (
            manifest
            if prev_manifest is None
            else prev_manifest.unionByName(manifest).distinct()
        ),
        None,
        "\n",
    )


def read_archived_headers(listing_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the header ``names`` and lineage of each listed file that has a header, without restoring any files."""
    lineage = col("file_name").alias("source_file"), col("modified_at").alias(
        "source_file_modified_at"
    )
    return (
        _get_header_lines(lines_df)
        .join(listing_df, "file_name")
        .select(*lineage, parse_header_names("line_text").alias("names"))
    )


def _get_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the first non-blank line of each file."""
    keys_df = (
        lines_df.filter(trim("line_text") != "")
        .groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
    )
    return join_with_prefilter(
        lines_df, pin(keys_df), ["file_name", "line_no"], "left_semi"
    )


def _write_files(lines_df: DataFrame, folder_uri: str) -> DataFrame:
    """Write sorted lines to the files named by ``stored_as`` and return the file names.

    Remote storage requires Spark's own writer. It creates a directory per file, which on a mounted disk is much
    slower than writing the files directly.
    """
    if folder_uri.startswith("file:"):
        text_df = lines_df.select(
            "stored_as", concat("line_text", lit("\n")).alias("text")
        )
        return text_df.mapInArrow(
            _make_mounted_folder_writer(folder_uri.removeprefix("file:")),
            "stored_as string",
        )
    lines_df.write.partitionBy("stored_as").mode("append").option(
        "maxRecordsPerFile", 0
    ).text(folder_uri)
    return lines_df.select("stored_as").distinct()


def _make_mounted_folder_writer(
    output_dir: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that writes files to a directory mounted on every node.

    It uses nothing from this package, so executors do not need it installed. Each file is written under a hidden
    temporary name and then renamed, so a failed or retried task never exposes a partial file.
    """

    def write_partition(batches):
        import itertools
        import uuid

        import pyarrow
        from pyarrow import compute, fs

        local_fs = fs.LocalFileSystem()

        def iter_chunks():
            for batch in batches:
                encoded_names = compute.run_end_encode(batch["stored_as"])
                lines_by_file = pyarrow.ListArray.from_arrays(
                    [0, *encoded_names.run_ends.to_pylist()], batch["text"]
                )
                text_by_file = compute.binary_join(
                    lines_by_file, pyarrow.scalar("", batch["text"].type)
                )
                yield from zip(encoded_names.values.to_pylist(), text_by_file)

        for file_name, chunks in itertools.groupby(
            iter_chunks(), key=lambda chunk: chunk[0]
        ):
            temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}"
            with local_fs.open_output_stream(temp_path, compression=None) as stream:
                for _, text in chunks:
                    stream.write(text.as_buffer())
            local_fs.move(temp_path, f"{output_dir}/{file_name}")
            yield pyarrow.record_batch({"stored_as": [file_name]})

    return write_partition
