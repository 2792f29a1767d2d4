"""Streaming source for Parquet files of raw rows that are already split into fields and have lineage columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feed import FEED_SCHEMA
from tillhouse.sources.landing import ColumnLayout
from tillhouse.sources.scans import create_file_stream_reader


@dataclass(frozen=True)
class Inbox:
    """A streaming source of raw rows, interchangeable with :class:`~tillhouse.sources.landing.CsvFolder`."""

    path: str
    schema: str = FEED_SCHEMA
    files_per_batch: int = 50_000

    @classmethod
    def of_tables(cls, data_dir: str, *table_names: str) -> "Inbox":
        """Create a source that streams tables in place. If a later run adds a table, only its files count as new."""
        return cls(f"{data_dir}/{{{','.join(table_names)}}}.parquet")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the rows of unprocessed files."""
        return (
            create_file_stream_reader(spark, self.files_per_batch)
            .schema(self.schema)
            .parquet(self.path, recursiveFileLookup=True)
        )

    def rows(self, batch_df: DataFrame, layout: ColumnLayout) -> DataFrame:
        """Return a micro-batch of :meth:`stream` unchanged. There are no headers to map, so ``layout`` is ignored."""
        return batch_df

    def deliver(self, df: DataFrame) -> None:
        """Append raw rows to the folder."""
        df.write.parquet(self.path, mode="append")
