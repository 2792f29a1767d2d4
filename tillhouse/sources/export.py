"""Export data samples as CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling, preserve whitespace and timestamp offsets, and write nulls and "" as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
_SAMPLE_NAME = "exported_sample"
_MIN_TASKS = 2048


def export_sample(
    df: DataFrame, order_by: Sequence[str], size: int, output_dir: str
) -> str:
    """Write the first ``size`` rows, sorted by ``order_by``, to a single CSV file with a header and return its path.

    Ordering by a content hash gives a uniform, deterministic sample. It is written to a dedicated subdirectory,
    overwriting any previous sample, so nothing else in ``output_dir`` is affected.
    """
    path = f"{output_dir.rstrip('/')}/{_SAMPLE_NAME}"
    # Each task emits its own top N rows, so keep the task count near the core count rather than the file count.
    num_tasks = max(df.sparkSession.sparkContext.defaultParallelism, _MIN_TASKS)
    df.coalesce(num_tasks).orderBy(*order_by).limit(size).write.options(
        **_CSV_OPTIONS
    ).csv(path, mode="overwrite")
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported sample using its original schema."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )
