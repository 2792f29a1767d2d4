"""Validation and auditing of bronze data before it reaches downstream layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from tillhouse.feed import LINEAGE_FIELDS, RAW_FIELDS
from tillhouse.functions.columns import any_of, all_not_null, quoted
from tillhouse.operators.expectations import require_not_null
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.landing import MALFORMED_COLUMN
from tillhouse.sources.scratch import pin
from tillhouse.sources.stored import StoredTable


class BronzeValidationError(ValueError):
    """Raised when a bronze load fails validation."""


def ingestion_audit(bronze: DataFrame) -> DataFrame:
    """Summarize a load in one row: row count, non-empty file count, ingestion time range and rescued row count."""
    return bronze.agg(
        count("*").alias("row_count"),
        count_distinct("source_file").alias("source_file_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        _count_rescued_rows(bronze).alias("rescued_count"),
    )


def header_drift(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Report each distinct header's added, missing and reordered columns, file count, and first and last seen times."""
    expected = lit(list(expected))
    header_stats = headers.groupBy("names").agg(
        count_distinct("source_file").alias("file_count"),
        F.min("source_file_modified_at").alias("first_seen_at"),
        F.max("source_file_modified_at").alias("last_seen_at"),
    )
    return header_stats.select(
        array_join("names", ",").alias("header"),
        array_join(array_except("names", expected), ",").alias("added_columns"),
        array_join(array_except(expected, "names"), ",").alias("missing_columns"),
        (
            array_intersect("names", expected) != array_intersect(expected, "names")
        ).alias("is_reordered"),
        *header_stats.drop("names").columns,
    )


def preview(bronze: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows for inspection."""
    return bronze.limit(num_rows)


def validate_bronze(bronze: DataFrame, max_rescued_share: float = 1.0) -> None:
    """Raise :class:`BronzeValidationError` on missing or non-string raw fields, null lineage or too many rescued rows."""
    types = dict(bronze.dtypes)
    if invalid_fields := [name for name in RAW_FIELDS if types.get(name) != "string"]:
        raise BronzeValidationError(
            f"These fields are missing or not text: {', '.join(invalid_fields)}"
        )
    counts = bronze.agg(
        count("*"), count_if(~all_not_null(LINEAGE_FIELDS)), _count_rescued_rows(bronze)
    )
    row_count, missing_lineage_count, rescued_count = counts.first()
    if missing_lineage_count:
        raise BronzeValidationError(
            f"{missing_lineage_count} of {row_count} new rows do not say which file or load they came from"
        )
    if rescued_count > max_rescued_share * row_count:
        raise BronzeValidationError(
            f"{rescued_count} of {row_count} new rows are malformed, above the limit of {max_rescued_share:.1%}"
        )


def load_valid_files(
    bronze: DataFrame, required: Sequence[str], table: StoredTable, version: int
) -> DataFrame:
    """Append the files that have no nulls in the ``required`` columns, and reject the other files entirely.

    Returns one row per file with its row count, null-key row count, accepted flag and stored row count.
    """
    file_results = pin(
        bronze.groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            count_if(~all_not_null(required)).alias("null_key_rows"),
        )
        .withColumn("accepted", col("null_key_rows") == 0)
    )
    accepted = join_dimension(
        bronze,
        file_results.filter("accepted").select("source_file"),
        ["source_file"],
        "left_semi",
    )
    table.append(
        require_not_null(accepted, required).select(*map(quoted, bronze.columns)),
        version,
    )
    stored_counts = (
        table.read().groupBy("source_file").agg(count("*").alias("stored_rows"))
    )
    return file_results.join(stored_counts, "source_file", "left").fillna(
        0, "stored_rows"
    )


def _count_rescued_rows(bronze: DataFrame) -> Column:
    return count_if(
        any_of(
            col(flag)
            for flag in ("is_rescued", MALFORMED_COLUMN)
            if flag in bronze.columns
        )
    )
