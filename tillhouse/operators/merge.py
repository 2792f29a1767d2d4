"""Incremental merge into an SCD Type 2 dimension whose earlier change records are no longer available."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, nvl2, struct

from tillhouse.functions.columns import all_of
from tillhouse.operators.numbering import assign_identity
from tillhouse.operators.runs import END, START
from tillhouse.operators.scd import current_versions
from tillhouse.sources.scratch import pin


def merge_versions(
    history: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    effective_column: str,
    surrogate_key: str,
) -> DataFrame:
    """Merge updates (at most one per key) into a stored history and return all resulting versions.

    A key without an open version gets a new one. If an update changes a tracked column and its ``effective_column``
    is after the current version's start, that version is closed and a new one is inserted. All other rows, including
    invalid stored rows, are left unchanged, so the merge is idempotent.

    ``action`` marks each row as kept, closed or inserted. Inserted rows get surrogate keys above the stored maximum.
    """
    current = current_versions(history, keys, surrogate_key).select(
        *keys, struct(surrogate_key, START, *tracked_columns).alias("_current")
    )
    current_version = col("_current")
    is_unchanged = all_of(
        col(name).eqNullSafe(current_version[name]) for name in tracked_columns
    )
    changes = pin(
        updates.select(*keys, *tracked_columns, col(effective_column).alias(START))
        .join(current, list(keys), "left")
        .filter(
            current_version.isNull()
            | ((col(START) > current_version[START]) & ~is_unchanged)
        )
        .select(
            *keys,
            *tracked_columns,
            START,
            current_version[surrogate_key].alias("_replaces")
        )
    )

    versions_to_close = changes.select(
        col("_replaces").alias(surrogate_key), col(START).alias("_closed_at")
    ).dropna()
    updated_history = history.join(
        versions_to_close, surrogate_key, "left"
    ).withColumns(
        {
            END: coalesce("_closed_at", END),
            "action": nvl2("_closed_at", lit("closed"), lit("kept")),
        }
    )
    max_key = history.agg(greatest(F.max(surrogate_key), lit(0))).scalar()
    inserted = assign_identity(
        changes.drop("_replaces"), surrogate_key, keys, above=max_key
    )
    return updated_history.select(*history.columns, "action").unionByName(
        inserted.withColumn("action", lit("inserted")), allowMissingColumns=True
    )
