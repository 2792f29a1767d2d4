"""Reader options and Spark settings for scanning folders with many files."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.session import preferring


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that accepts late-arriving files of any age.

    By default, Spark ignores files more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def small_file_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes scans for many small files without overriding user-set configuration."""
    settings = {
        # By default each file gets its own listing task, which takes longer than reading a small file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 8)
        ),
        # The default open cost of 4 MB per file gives tasks equal file counts but heavily skewed row counts.
        "spark.sql.files.openCostInBytes": "16k",
    }
    return preferring(spark, settings)
