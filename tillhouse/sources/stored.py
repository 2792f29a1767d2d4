"""Versioned Parquet tables with atomic commits, safe to rewrite even if the job fails partway through.

Plain Parquet has no MERGE, and overwriting a folder while reading it loses data. Every write therefore goes to a new
folder and becomes visible only once a metadata file commits it to the table. An interrupted write leaves the
previous version intact, and writing an already committed version is a no-op. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import preferring
from tillhouse.sources.folders import Folder

SLICE_COLUMN = "slice_no"
_VERSION_FILE_PREFIX = "_version_"
# Without concurrent output writers, each task sorts all its rows by slice before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Replaceable slices are rewritten often. Use zstd because Snappy would not compress their hex fingerprints.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class _VersionMetadata:
    version: int = -1
    schema: dict | None = None
    slices: dict[str, str] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedSlices:
    """Slices that have been written but not yet committed."""

    schema: StructType
    slices: dict[str, str]


class StoredTable:
    """A versioned table of numbered slices, each a Parquet folder. A write adds or replaces whole slices."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.uri = self._folder.uri
        self._written_here: set[str] = set()
        version = self._folder.highest_number(_VERSION_FILE_PREFIX)
        self._record = (
            _VersionMetadata() if version is None else self._record_of(version)
        )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first commit."""
        return self._record.version

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version >= 0

    @property
    def schema(self) -> StructType:
        """The table's current schema."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.uri}")
        return StructType.fromJson(self._record.schema)

    @property
    def slices(self) -> dict[int, str]:
        """A mapping of slice number to folder URI."""
        return {
            int(slice_no): f"{self.uri}/{folder}"
            for slice_no, folder in self._record.slices.items()
        }

    @property
    def notes(self) -> Mapping[str, object]:
        """Custom metadata stored with the latest commit."""
        return self._record.notes

    def read(self, slices: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or only the given slices. Columns added after a slice was written are null in it."""
        folders = [
            folder
            for slice_no, folder in self.slices.items()
            if slices is None or slice_no in slices
        ]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_appended(self, after: int) -> DataFrame:
        """Read the rows appended by versions later than ``after``."""
        return self.read(range(after + 1, self.version + 1))

    def slices_added(self, after: int) -> dict[int, str] | None:
        """Return the slices added since version ``after``, or None if the schema or an existing slice has changed."""
        previous = self._record_of(after)
        if (
            previous.schema != self._record.schema
            or not previous.slices.items() <= self._record.slices.items()
        ):
            return None
        return {
            slice_no: folder
            for slice_no, folder in self.slices.items()
            if str(slice_no) not in previous.slices
        }

    def append(self, rows: DataFrame, version: int) -> None:
        """Append rows as the slice numbered ``version``, adding any new columns to the table schema."""
        if version > self.version:
            existing = self.schema if self.exists else StructType()
            schema = StructType(
                [
                    *existing,
                    *(
                        column
                        for column in rows.schema
                        if column.name not in existing.names
                    ),
                ]
            )
            self._commit(
                version,
                schema,
                {**self._record.slices, str(version): self._write(rows, version)},
            )

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        version = self.version + 1 if version is None else version
        if version > self.version:
            self._commit(version, rows.schema, {"0": self._write(rows, version)}, notes)

    def draft(self, rows: DataFrame, version: int) -> StagedSlices:
        """Stage rows partitioned by ``slice_no``. Pass the result to :meth:`replace_slices` to commit it."""
        with preferring(rows.sparkSession, _CONCURRENT_WRITER_CONF):
            folder = self._write(rows, version, SLICE_COLUMN, **_COMPRESSION_OPTIONS)
        partitions = [
            name
            for name in Folder(self.spark, f"{self.uri}/{folder}").names()
            if name.startswith(SLICE_COLUMN)
        ]
        return StagedSlices(
            rows.drop(SLICE_COLUMN).schema,
            {
                name.removeprefix(f"{SLICE_COLUMN}="): f"{folder}/{name}"
                for name in partitions
            },
        )

    def read_draft(self, staged: StagedSlices) -> DataFrame:
        """Read the rows of staged slices."""
        return self.spark.read.schema(staged.schema).parquet(
            *(f"{self.uri}/{name}" for name in staged.slices.values())
        )

    def replace_slices(
        self,
        slices: Collection[int],
        rows: DataFrame | StagedSlices,
        version: int,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Drop ``slices`` and write every slice whose ``slice_no`` appears in ``rows``. Other slices are untouched."""
        if version > self.version:
            staged = (
                rows if isinstance(rows, StagedSlices) else self.draft(rows, version)
            )
            retained = {
                slice_no: folder
                for slice_no, folder in self._record.slices.items()
                if int(slice_no) not in slices
            }
            self._commit(version, staged.schema, retained | staged.slices, notes)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from earlier or interrupted runs, for a retention job to delete."""
        unreferenced = set(self._folder.names()) - self._folders_in_use()
        return sorted(
            f"{self.uri}/{name}" for name in unreferenced if name.startswith("v")
        )

    def _record_of(self, version: int) -> _VersionMetadata:
        return _VersionMetadata(
            **json.loads(self._folder.read_text(f"{_VERSION_FILE_PREFIX}{version}"))
        )

    def _write(
        self,
        rows: DataFrame,
        version: int,
        partition_by: str | None = None,
        **options: str,
    ) -> str:
        name = f"v{version}_{uuid.uuid4().hex[:8]}"
        rows.write.options(**options).parquet(
            f"{self.uri}/{name}", partitionBy=partition_by
        )
        self._written_here.add(name)
        return name

    def _commit(
        self,
        version: int,
        schema: StructType,
        slices: dict[str, str],
        notes: Mapping[str, object] | None = None,
    ) -> None:
        metadata = _VersionMetadata(
            version, schema.toNullable().jsonValue(), slices, dict(notes or {})
        )
        self._folder.write_text(
            f"{_VERSION_FILE_PREFIX}{version}", json.dumps(asdict(metadata))
        )
        self._record = metadata
        for name in self._written_here - self._folders_in_use():
            self._folder.remove(name)
            self._written_here.remove(name)

    def _folders_in_use(self) -> set[str]:
        return {folder.split("/")[0] for folder in self._record.slices.values()}
