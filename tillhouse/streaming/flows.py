"""Tables maintained incrementally from a change data feed.

A flow defines such a table once. :meth:`Flow.build` computes it from all changes, and :meth:`Flow.update` applies
a batch of changes to a stored copy. The stored table converges to the full build regardless of how the changes are
batched or the order in which batches arrive. There is no watermark, so late-arriving changes are never dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    nvl2,
    row_number,
    unix_date,
    unix_micros,
)

from tillhouse.functions.columns import all_not_null, quoted
from tillhouse.operators.dealing import (
    repartition_for_sort,
    repartition_for_ranking,
    required_sort_partitions,
)
from tillhouse.operators.expectations import require_not_null
from tillhouse.operators.joins import join_with_prefilter
from tillhouse.operators.numbering import assign_identity
from tillhouse.operators.ranking import KEY_HASH, latest_per_key
from tillhouse.operators.runs import END, START
from tillhouse.operators.scd import first_seen, scd1, scd2
from tillhouse.operators.sets import union_results
from tillhouse.sources.layout import cluster_by_range, derive_clustered
from tillhouse.sources.scratch import cleaning_up, pin
from tillhouse.sources.stored import SLICE_COLUMN, StoredTable

# 1 for a row that a batch inserts, and -1 for one that it deletes.
SIGN_COLUMN = "_sign"
# The table version that inserted a row, which is also the ID of the slice it is stored in.
_ADDED_IN_COLUMN = "_added_in"


def unchanged(changes: DataFrame) -> DataFrame:
    """Return the changes as they are. This is the default ``prepare`` step."""
    return changes


@dataclass(frozen=True, kw_only=True)
class Flow(ABC):
    """Base class for all flows.

    ``prepare`` is a row-level transform, applied first, that filters the changes or adds columns. ``shown_as`` holds
    SQL expressions for the columns exposed to readers, if those should differ from the output of :meth:`build`.
    """

    prepare: Callable[[DataFrame], DataFrame] = unchanged
    cluster_by: Sequence[str] = ()
    shown_as: Sequence[str] = ()

    @property
    def shown(self) -> list[str]:
        """SQL expressions for the columns exposed to readers, excluding internal bookkeeping columns."""
        return list(self.shown_as or map(quoted, self._built_columns()))

    @abstractmethod
    def build(self, changes: DataFrame) -> DataFrame:
        """Compute the full table from the given changes."""

    def read(self, table: StoredTable) -> DataFrame:
        """Read the stored table, selecting the columns exposed to readers."""
        return table.read().selectExpr(*self.shown)

    def update(
        self,
        table: StoredTable,
        batch: DataFrame,
        version: int,
        log: StoredTable | None = None,
    ) -> None:
        """Apply a batch unless the table already has that version. ``log`` stores each batch under its version."""
        if version > table.version:
            with cleaning_up(table.spark):
                self._absorb(table, batch, version, log)

    def catch_up(self, table: StoredTable, log: StoredTable) -> None:
        """Apply everything appended to the change log since the last update as a single batch."""
        self.update(table, log.read_appended(after=table.version), log.version, log)

    @abstractmethod
    def _built_columns(self) -> list[str]:
        """Return the output column names of :meth:`build`."""

    @abstractmethod
    def _absorb(
        self,
        table: StoredTable,
        batch: DataFrame,
        version: int,
        log: StoredTable | None,
    ) -> None:
        """Apply the batch and write the updated table."""


@dataclass(frozen=True, kw_only=True)
class AppendFlow(Flow):
    """Append-only flow with one row per change, including duplicates."""

    columns: Sequence[str]

    def build(self, changes: DataFrame) -> DataFrame:
        return self.prepare(changes).select(*self.columns)

    def _built_columns(self) -> list[str]:
        return list(self.columns)

    def _absorb(
        self,
        table: StoredTable,
        batch: DataFrame,
        version: int,
        log: StoredTable | None,
    ) -> None:
        table.append(cluster_by_range(self.build(batch), self.cluster_by), version)


@dataclass(frozen=True, kw_only=True)
class FirstSeenFlow(Flow):
    """SCD Type 2 where the key determines the attributes, so a batch can only add keys or backdate their start."""

    keys: Sequence[str]
    sequence_by: str
    attributes: Sequence[str] = ()

    def build(self, changes: DataFrame) -> DataFrame:
        return first_seen(
            self.prepare(changes), self.keys, self.sequence_by, self.attributes
        )

    def _built_columns(self) -> list[str]:
        return [*self.keys, *self.attributes, START, END]

    def _absorb(
        self,
        table: StoredTable,
        batch: DataFrame,
        version: int,
        log: StoredTable | None,
    ) -> None:
        versions = self.build(batch)
        if table.exists:
            versions = first_seen(
                versions.unionByName(table.read()), self.keys, START, self.attributes
            )
        table.replace(cluster_by_range(versions, self.cluster_by), version)


@dataclass(frozen=True, kw_only=True)
class UpsertFlow(Flow):
    """Flow that applies each batch as inserts and deletes, shuffling only the changed rows.

    Inserted rows go into a new slice. An existing slice is rewritten only if rows are deleted from it, preserving
    its order and without a shuffle. ``on_change`` receives the inserts and deletes with their :data:`SIGN_COLUMN`,
    plus the version, before they are committed. If the job stops before the commit, it receives them again on retry.
    """

    keys: Sequence[str]
    on_change: Callable[[DataFrame, int], None] | None = None

    def _start(
        self,
        table: StoredTable,
        df: DataFrame,
        version: int,
        metadata: Mapping | None = None,
    ) -> None:
        draft = table.draft(self._new_slice(df, version), version)
        if self.on_change:
            self.on_change(
                table.read_draft(draft)
                .drop(_ADDED_IN_COLUMN)
                .withColumn(SIGN_COLUMN, lit(1)),
                version,
            )
        table.replace_slices((), draft, version, metadata)

    def _apply(
        self,
        table: StoredTable,
        deltas: DataFrame,
        merge_keys: Sequence[str],
        version: int,
        metadata: Mapping | None = None,
    ) -> None:
        deltas = pin(deltas)
        if self.on_change:
            self.on_change(deltas.drop(_ADDED_IN_COLUMN), version)
        inserts, deletes = (
            deltas.filter(col(SIGN_COLUMN) == sign).drop(SIGN_COLUMN)
            for sign in (1, -1)
        )
        deletes_per_slice = dict(deletes.groupBy(_ADDED_IN_COLUMN).count().collect())
        deleted_keys = deletes.select(*merge_keys)
        num_partitions = required_sort_partitions(
            deletes, sum(deletes_per_slice.values())
        )
        retained = join_with_prefilter(
            table.read(deletes_per_slice),
            deleted_keys,
            merge_keys,
            "left_anti",
            unique=True,
            tasks=num_partitions,
        )
        inserts = self._new_slice(cluster_by_range(inserts, self.cluster_by), version)
        output = inserts.unionByName(
            retained.withColumn(SLICE_COLUMN, col(_ADDED_IN_COLUMN))
        )
        table.replace_slices(deletes_per_slice, output, version, metadata)

    def _new_slice(self, df: DataFrame, version: int) -> DataFrame:
        version_columns = dict.fromkeys(
            [_ADDED_IN_COLUMN, SLICE_COLUMN], lit(version).cast("bigint")
        )
        return df.withColumns(version_columns)


@dataclass(frozen=True, kw_only=True)
class ScdType1Flow(UpsertFlow):
    """SCD Type 1: keep the latest change per key by sequence. The stored table also keeps the sequence columns."""

    sequence_by: Sequence[str]
    columns: Sequence[str]

    def build(self, changes: DataFrame) -> DataFrame:
        return self.current(changes).drop(KEY_HASH)

    def current(self, changes: DataFrame) -> DataFrame:
        """Build the table with its key hash, for :func:`~tillhouse.operators.joins.join_aggregated_facts`."""
        return _current(
            self._contenders(changes), self.keys, self.sequence_by, self.columns
        )

    def _built_columns(self) -> list[str]:
        return [*self.keys, *self.columns]

    def _contenders(self, changes: DataFrame) -> DataFrame:
        stored_columns = dict.fromkeys([*self.keys, *self.columns, *self.sequence_by])
        return repartition_for_ranking(
            self.prepare(changes)
            .filter(all_not_null(self.keys))
            .select(*stored_columns),
            self.keys,
        )

    def _winners(self, changes: DataFrame) -> DataFrame:
        return scd1(self._contenders(changes), self.keys, self.sequence_by)

    def _absorb(
        self,
        table: StoredTable,
        batch: DataFrame,
        version: int,
        log: StoredTable | None,
    ) -> None:
        if not table.exists:
            self._start(
                table, derive_clustered(batch, self._winners, self.cluster_by), version
            )
            return
        updates = pin(self._winners(batch))
        update_count = updates.count()
        batch_keys = updates.select(*self.keys)
        num_partitions = required_sort_partitions(updates, update_count)
        existing = join_with_prefilter(
            table.read(),
            batch_keys,
            self.keys,
            "left_semi",
            unique=True,
            tasks=num_partitions,
        )
        # Break sequence ties in favor of the stored row, so that a redelivered row is a no-op.
        window = Window.partitionBy(*self.keys).orderBy(
            *map(desc, [*self.sequence_by, _ADDED_IN_COLUMN])
        )
        sign = (row_number().over(window) == 1).cast("int") - isnotnull(
            _ADDED_IN_COLUMN
        ).cast("int")
        combined = repartition_for_sort(
            updates.unionByName(existing, allowMissingColumns=True),
            self.keys,
            2 * update_count,
        )
        self._apply(
            table,
            combined.withColumn(SIGN_COLUMN, sign).filter(col(SIGN_COLUMN) != 0),
            self.keys,
            version,
        )


@dataclass(frozen=True, kw_only=True)
class History(UpsertFlow):
    """SCD Type 2: one version per run of unchanged ``tracked`` columns; see :func:`~tillhouse.operators.scd.scd2`.

    The stored versions are not enough to apply a late-arriving change. Value A on days 1 and 5 collapses into one
    version, and a late B on day 3 must restore A from day 5. An update therefore needs the change log, but reads only
    batches with changes at or after its own earliest change: none, if it is newer than all of them. With a
    ``surrogate_key``, a version keeps its key as long as its start is unchanged, retired keys are never reused, and a
    null business key fails the write.
    """

    sequence_by: str
    tracked: Sequence[str]
    carried: Sequence[str] = ()
    tie_break: Sequence[str] = ()
    surrogate_key: str | None = None

    def build(self, changes: DataFrame) -> DataFrame:
        return self._numbered(self._versions(self.observations(changes)), above=0)

    def observations(self, changes: DataFrame) -> DataFrame:
        """Prepare the changes and select the columns needed to build the history."""
        prepared = self.prepare(changes).select(*self.keys, *self._precedence())
        return require_not_null(prepared, self.keys) if self.surrogate_key else prepared

    def log_entries(self, changes: DataFrame) -> DataFrame:
        """Return the minimal change log entries: one row per key and sequence, clustered by sequence."""
        deduplicated = latest_per_key(
            self.observations(changes),
            [*self.keys, self.sequence_by],
            self._precedence(),
        )
        return cluster_by_range(
            deduplicated.filter(all_not_null(self.keys)), [self.sequence_by]
        )

    def current(self, changes: DataFrame) -> DataFrame:
        """Return the attributes and key hash of each key's current version without computing the full history."""
        return _current(
            self.prepare(changes),
            self.keys,
            self._precedence(),
            [*self.tracked, *self.carried],
        )

    def _precedence(self) -> list[str]:
        return list(
            dict.fromkeys(
                [self.sequence_by, *self.tie_break, *self.tracked, *self.carried]
            )
        )

    def _built_columns(self) -> list[str]:
        return [
            *filter(None, [self.surrogate_key]),
            *self.keys,
            *self.tracked,
            *self.carried,
            START,
            END,
        ]

    def _absorb(
        self,
        table: StoredTable,
        batch: DataFrame,
        version: int,
        log: StoredTable | None,
    ) -> None:
        new_changes = self.observations(batch)
        ordinal = _sequence_to_ordinal(new_changes, self.sequence_by)
        batch_min, batch_max = new_changes.agg(F.min(ordinal), F.max(ordinal)).first()
        # Each entry is [first version, last version, maximum sequence ordinal] for a range of log batches.
        log_ranges = table.notes.get("reaches", [])
        metadata = {
            "reaches": (
                log_ranges
                if batch_max is None
                else [*log_ranges, [table.version + 1, version, batch_max]]
            )
        }
        if not table.exists:
            self._start(
                table,
                cluster_by_range(self.build(batch), self.cluster_by),
                version,
                metadata,
            )
            return
        if log is None:
            raise ValueError("Updating a history needs the log of all changes so far")

        overlapping = (
            bounds
            for *bounds, range_max in log_ranges
            if batch_max is not None and (self.carried or range_max >= batch_min)
        )
        prior_changes = log.read(
            {
                log_version
                for first, last in overlapping
                for log_version in range(first, last + 1)
            }
        )
        affected, replay_changes = self._reopened(
            table.read(), new_changes, self.observations(prior_changes)
        )
        rebuilt = self._versions(replay_changes)
        merge_keys = [*self.keys, START]
        if self.surrogate_key:
            max_key = greatest(
                F.max(self.surrogate_key), lit(table.notes.get("highest_key", 0))
            )
            metadata["highest_key"] = table.read().agg(max_key).first()[0]
            rebuilt = rebuilt.join(
                affected.select(*merge_keys, self.surrogate_key), merge_keys, "left"
            )
            rebuilt = self._numbered(rebuilt, above=metadata["highest_key"])

        grouped = rebuilt.unionByName(
            affected.drop("_since"), allowMissingColumns=True
        ).groupBy(*self._built_columns())
        net_sign = F.sum(nvl2(_ADDED_IN_COLUMN, lit(-1), lit(1))).cast("int")
        deltas = grouped.agg(
            F.max(_ADDED_IN_COLUMN).alias(_ADDED_IN_COLUMN), net_sign.alias(SIGN_COLUMN)
        )
        self._apply(
            table, deltas.filter(col(SIGN_COLUMN) != 0), merge_keys, version, metadata
        )

    def _reopened(
        self, stored: DataFrame, new_changes: DataFrame, prior_changes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored versions that the new changes may affect, and the changes needed to rebuild them.

        History before a key's earliest new change is unaffected, so the version active at that point substitutes for
        the older log entries. This does not apply with carried columns, whose values may come from later changes.
        """
        sequence = col(self.sequence_by)
        since = col("_since")
        batch_keys = pin(
            new_changes.groupBy(*self.keys).agg(F.min(sequence).alias("_since"))
        )
        affected = join_with_prefilter(stored, batch_keys, self.keys, "inner")
        if self.carried:
            return pin(affected), pin(
                new_changes.unionByName(
                    join_with_prefilter(
                        prior_changes, batch_keys, self.keys, "left_semi"
                    )
                )
            )
        affected = pin(affected.filter(isnull(END) | (col(END) >= since)))
        base_versions = affected.filter(col(START) < since).select(
            *self.keys, *self.tracked, START
        )
        recent_changes = prior_changes.filter(
            sequence >= batch_keys.agg(F.min(since)).scalar()
        )
        overlapping_changes = (
            join_with_prefilter(recent_changes, batch_keys, self.keys, "inner")
            .filter(sequence >= since)
            .drop("_since")
        )
        replay_changes = union_results(
            [
                new_changes,
                overlapping_changes,
                base_versions.withColumn(self.sequence_by, col(START)).drop(START),
            ]
        )
        return affected, pin(replay_changes)

    def _versions(self, changes: DataFrame) -> DataFrame:
        return scd2(
            changes,
            self.keys,
            self.sequence_by,
            self.tracked,
            carried=self.carried,
            tie_break=self.tie_break,
        )

    def _numbered(self, versions: DataFrame, above: int) -> DataFrame:
        if not self.surrogate_key:
            return versions
        return assign_identity(versions, self.surrogate_key, [*self.keys, START], above)


def _current(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    return latest_per_key(
        changes.filter(all_not_null(keys)), keys, order_by, keep_hash=True
    ).select(KEY_HASH, *keys, *columns)


def _sequence_to_ordinal(df: DataFrame, sequence_by: str) -> Column:
    """Map the sequence to a monotonically non-decreasing integer, or to a constant for types with no such mapping."""
    converters = {
        "date": unix_date,
        "timestamp": unix_micros,
        "int": col,
        "bigint": col,
    }
    converter = converters.get(dict(df.dtypes)[sequence_by])
    return converter(sequence_by) if converter else lit(0)
