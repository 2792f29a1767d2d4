"""Bronze-to-silver queries for each of the seven cleaning policies."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.designs import (
    clamp,
    flag,
    keyed,
    lenient,
    nullify,
    standard,
    strict,
)
from tillhouse.plans.domains import value_domains
from tillhouse.plans.policy import SAMPLE_ORDER, order_sequence, parse_fields, cast_feed
from tillhouse.queries.inputs import read_feed, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.export import export_sample, read_export
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.stored import StoredTable


def typed_feed(
    spark: SparkSession, data_dir: str, fail_on_bad_value: bool = False
) -> DataFrame:
    """Return every row with parsed numbers and dates, a parse failure count and a row hash."""
    return cast_feed(read_feed(spark, data_dir), strict=fail_on_bad_value)


def content_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a deterministic timestamp within its order date to sequence same-day changes."""
    parsed_df = parse_fields(read_feed(spark, data_dir))
    return parsed_df.select(
        "transaction_id",
        "order_date",
        "row_hash",
        order_sequence().alias("sequence_at"),
    )


def silver_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales with derived age band, amount, shipping delay and period columns."""
    return silver(spark, data_dir, standard.POLICY)


def silver_nullify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales, with implausible ages, discounts, genders and ship dates set to null."""
    return silver(spark, data_dir, nullify.POLICY)


def silver_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with the required keys, clamping out-of-range measures and retaining the parsed originals."""
    return silver(spark, data_dir, clamp.POLICY)


def silver_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, including those with zero quantity or price, with defaults for missing codes."""
    return silver(spark, data_dir, lenient.POLICY)


def silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only fully valid rows, in title case, with a hashed location key and a hash-based sequence timestamp."""
    return silver(spark, data_dir, strict.POLICY)


def silver_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with typed columns and flags for invalid amounts, invalid ages and missing keys."""
    return silver(spark, data_dir, flag.POLICY)


def silver_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with strictly formatted dates and a plausible age, leaving discounts unchanged."""
    return silver(spark, data_dir, keyed.POLICY)


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each of the nullify policy's drop rules and warnings."""
    return nullify.POLICY.rule_counts(read_feed(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into silver and quarantine tables, and return the quarantined rows with their failed rules."""
    bronze_df = read_feed(spark, data_dir)
    output_dir = new_scratch_path(spark, "quarantine")
    silver_table = StoredTable(spark, f"{output_dir}/silver")
    quarantine_table = StoredTable(spark, f"{output_dir}/quarantine")
    policy = standard.POLICY
    run_concurrently(
        spark,
        [
            lambda: silver_table.replace(policy.silver(bronze_df)),
            lambda: quarantine_table.replace(policy.rejects(bronze_df)),
        ],
    )
    return quarantine_table.read()


def export_silver_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, output_dir: str | None = None
) -> DataFrame:
    """Export a deterministic sample of cleaned rows to CSV, then read it back and return it."""
    silver_df = silver(spark, data_dir, standard.POLICY)
    path = export_sample(
        silver_df, SAMPLE_ORDER, size, output_dir or new_scratch_path(spark, "export")
    )
    return read_export(spark, path, silver_df.schema)


def feed_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products, locations, payment types and statuses in valid sales, and the max transaction ID."""
    return value_domains(silver(spark, data_dir, standard.POLICY))
