"""Scratch storage and checkpoints that are shared by all executors and survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import preferring, run_concurrently
from tillhouse.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# By default a completed query's shuffle files stay on disk until JVM garbage collection runs.
_PROMPT_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_temp_folders: ContextVar[list[str]] = ContextVar("temporary folders")
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_verified_shared_folders: set[str] = set()
_shared_folder_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_resolve_shared_folder(spark).rstrip('/')}/{_make_unique_name(prefix)}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_scratch_path` that is deleted when the enclosing :func:`cleaning_up` block, if any, exits."""
    path = new_scratch_path(spark, prefix)
    _scoped_temp_folders.get([]).append(path)
    return path


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary folders on exit. DataFrames backed by them can no longer be read."""
    temp_paths: list[str] = []
    token = _scoped_temp_folders.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for path in temp_paths:
            _delete_path(spark, path)


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to a temporary Parquet folder and return a DataFrame that reads from it.

    Use this for a result that is read more than once. It is computed once, survives executor loss, and has a
    known size on disk, which is used to decide whether it can be broadcast.
    """
    return _write_checkpoint(rows, new_temp_path(rows.sparkSession, "pinned"))


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently with :func:`pin`."""
    return run_concurrently(dfs[0].sparkSession, [partial(pin, df) for df in dfs])


def run_and_checkpoint(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, checkpoint its result as :func:`pin` does, and delete its intermediate data."""
    path = new_temp_path(spark, "result")
    with cleaning_up(spark), preferring(spark, _PROMPT_SHUFFLE_CLEANUP):
        return _write_checkpoint(job(), path)


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run under :func:`run_and_checkpoint`, so that only its result remains on disk.

    The job's first argument must be the SparkSession.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return run_and_checkpoint(spark, partial(job, spark, *args, **kwargs))

    return wrapper


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete checkpoints created by :func:`pin` without waiting for the block to exit. They must not be read again."""
    for df in dfs:
        if path := _checkpoint_paths.pop(df, None):
            _delete_path(df.sparkSession, path)


def _write_checkpoint(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    checkpoint_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _checkpoint_paths[checkpoint_df] = path
    return checkpoint_df


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def _delete_path(spark: SparkSession, path: str) -> None:
    parent, name = path.rsplit("/", 1)
    Folder(spark, parent).remove(name)


def _resolve_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with _shared_folder_lock:
        if re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            return checkpoint_dir or _get_local_temp_folder().name
        if not checkpoint_dir:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        if checkpoint_dir not in _verified_shared_folders:
            _validate_shared_folder(spark, Folder(spark, checkpoint_dir))
            _verified_shared_folders.add(checkpoint_dir)
        return checkpoint_dir


def _validate_shared_folder(spark: SparkSession, folder: Folder) -> None:
    """Check that the driver sees executor writes to a ``file:`` path, which may be a network mount or a local disk."""
    if folder.uri.startswith("file:"):
        probe_name = _make_unique_name("probe")
        num_tasks = spark.sparkContext.defaultParallelism
        spark.range(num_tasks, numPartitions=num_tasks).write.parquet(
            f"{folder.uri}/{probe_name}"
        )
        num_visible = sum(
            entry.startswith("part-")
            for entry in Folder(spark, f"{folder.uri}/{probe_name}").names()
        )
        folder.remove(probe_name)
        if num_visible < num_tasks:
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} names {folder.uri}, which not all executors share."
            )


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch folder for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)
