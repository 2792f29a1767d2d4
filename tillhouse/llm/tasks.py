"""Helpers for running this package's vectorised code in Spark tasks, on batches bounded by byte size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct

from tillhouse.functions.columns import quoted, unique_column_name
from tillhouse.llm.arrays import balanced_slices, run_offsets
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import pin, new_scratch_path

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 1 << 20

_PACKAGE = "tillhouse"
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def text_column(name: str) -> Column:
    """Cast a column to string, since an all-null column may not have string type."""
    return col(quoted(name)).cast("string")


def byte_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split a text column into slices of roughly equal byte size."""
    return balanced_slices(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def with_text_results(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    text: str,
    *args: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``func(texts, *args)`` as an Arrow UDF and add its fields as columns. Other columns stay in the JVM."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in byte_slices(columns[0], batch_bytes):
                yield func(*(column[row_slice] for column in columns))

    ship_package(df.sparkSession)
    inputs = struct(
        *(
            column.alias(f"input_{n}")
            for n, column in enumerate([text_column(text), *args])
        )
    )
    # The UDF is deterministic, but marking it nondeterministic stops Spark from running it for both filter and output.
    udf = arrow_udf(apply_in_slices, schema).asNondeterministic()
    result_col = unique_column_name(df, "_results")
    result_df = df.withColumn(result_col, udf(inputs))
    return result_df.withColumns(
        {
            name: col(result_col)[name]
            for name in result_df.schema[result_col].dataType.names
        }
    ).drop(result_col)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to record batches sliced by the byte size of their ``text`` column."""

    def apply_in_slices(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in byte_slices(batch["text"], batch_bytes):
                yield func(batch[row_slice])

    return map_batches(df, apply_in_slices, schema)


def iter_sorted_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple[int, ...], Batches]]:
    """Group sorted batches by integer key columns, holding at most one batch in memory."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(run_offsets(*columns).tolist()):
                yield tuple(int(column[start]) for column in columns), batch[start:stop]

    for key, group in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        yield key, (batch_slice for _, batch_slice in group)


def materialize_small(df: DataFrame) -> DataFrame:
    """Write a result much smaller than the corpus as one file per core, avoiding a tiny file per shuffle partition."""
    return pin(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so they do not need it installed."""
    with _ship_lock:
        if spark.sparkContext.applicationId not in _shipped_app_ids:
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
            folder = Folder(spark, new_scratch_path(spark, "code"))
            name = f"{folder.path.rsplit('/', 1)[-1]}.zip"
            folder.write_bytes(name, buffer.getvalue())
            spark.sparkContext.addPyFile(f"{folder.uri}/{name}")
            _shipped_app_ids.add(spark.sparkContext.applicationId)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
