"""Deterministic keys, hashes and sequence values, derived from row content so they are stable across reruns."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    ifnull,
    lit,
    md5,
    pmod,
    sha2,
    trim,
    xxhash64,
)

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.functions.dates import MICROS_PER_DAY, timestamp_within_day


def composite_key(
    columns: Sequence[ColumnOrName], digest: Literal["plain", "md5", "sha256"] = "plain"
) -> Column:
    """Build a pipe-delimited key from the non-null values, as plain text or as a hex digest."""
    key = concat_ws("|", *columns)
    return {"plain": key, "md5": md5(key), "sha256": sha2(key, 256)}[digest]


def row_hash(fields: Sequence[ColumnOrName]) -> Column:
    """Return the MD5 of a row's raw text fields, with null as ``~``. Breaks ties independently of arrival order."""
    null_placeholder = lit("~")
    return md5(concat_ws("|", *(ifnull(field, null_placeholder) for field in fields)))


def concat_attributes(attributes: Sequence[ColumnOrName]) -> Column:
    """Concatenate a dimension row's attributes with ``||``, encoding null as ``NULL``."""
    null_placeholder = lit("NULL")
    return concat_ws(
        "||",
        *(
            ifnull(as_column(attr).cast("string"), null_placeholder)
            for attr in attributes
        )
    )


def attribute_hash(attributes: Sequence[ColumnOrName]) -> Column:
    """Return the SHA-256 of :func:`concat_attributes`, for change detection."""
    return sha2(concat_attributes(attributes), 256)


def hash_sequence_timestamp(
    date: ColumnOrName, fields: Sequence[ColumnOrName]
) -> Column:
    """Derive a timestamp within ``date`` from a hash of the trimmed fields, to order same-day changes."""
    content_hash = xxhash64(concat_ws("|", *(trim(field) for field in fields)))
    return timestamp_within_day(date, pmod(content_hash, lit(MICROS_PER_DAY)))


def hash_bucket(columns: Sequence[ColumnOrName], num_buckets: int | Column) -> Column:
    """Hash the column values to a uniformly distributed bucket ID in ``[0, num_buckets)``."""
    return pmod(xxhash64(*columns), lit(num_buckets))
