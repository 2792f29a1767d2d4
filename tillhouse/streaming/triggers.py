"""Streaming queries with an ``availableNow`` trigger: process all new data since the checkpoint, then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.folders import Folder
from tillhouse.sources.scans import small_file_scan_settings
from tillhouse.sources.scratch import cleaning_up
from tillhouse.sources.stored import StoredTable


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    table: StoredTable,
    write: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write`` with each new micro-batch and its target version in ``table``, starting from 1.

    An interrupted batch is replayed with the same rows and version, so retries are idempotent. If no data has ever
    arrived, ``write`` receives an empty batch as version 0, so the table exists after any run.
    """
    spark = stream.sparkSession
    if table.exists and not Folder(spark, checkpoint).names():
        # Without the checkpoint, versions would restart at 1 and new batches would be skipped as already written.
        raise FileNotFoundError(
            f"The checkpoint of {table.uri} is missing; the table must be rebuilt"
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cleaning_up(spark):
            write(batch, batch_id + 1)

    _run_available_now(spark, stream.writeStream.foreachBatch(write_batch), checkpoint)
    if not table.exists:
        write_batch(spark.read.schema(stream.schema).parquet(), -1)


def append_table(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append new rows exactly once to a Parquet directory, itself usable as a streaming source, and return its rows."""
    _run_available_now(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        checkpoint,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    with small_file_scan_settings(spark):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
