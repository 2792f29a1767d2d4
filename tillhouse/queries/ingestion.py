"""CSV ingestion into bronze tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.feed import RAW_FIELDS
from tillhouse.operators.sets import union_with_labels
from tillhouse.plans import bronze as checks
from tillhouse.queries.inputs import read_landing_archive, restore_landing_folder
from tillhouse.sources.archive import read_archived_headers, restore_files
from tillhouse.sources.inference import infer_types, apply_inferred_types
from tillhouse.sources.landing import FILE_LINEAGE_COLUMNS, CsvFolder, ColumnLayout
from tillhouse.sources.scratch import (
    cleaning_up,
    new_scratch_path,
    self_contained,
    new_temp_path,
)
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.ingest import ingest_new_files

# Known fields that upstream sources add to the original sixteen.
EVOLVED_FIELDS = ("sales_channel", "loyalty_points", "gift_note")


def bronze_evolving_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files with schema evolution based on their headers, and return the known columns."""
    bronze = _ingest_to_bronze(spark, data_dir, ColumnLayout(evolve=True))
    return bronze.select(
        *RAW_FIELDS,
        *(_column_or_null(bronze, name) for name in EVOLVED_FIELDS),
        *FILE_LINEAGE_COLUMNS,
    )


def bronze_rescue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files with the fixed sixteen-column schema, keeping malformed or unexpected input in ``rescued_data``."""
    return _ingest_to_bronze(spark, data_dir, ColumnLayout(rescue=True))


@self_contained
def bronze_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and return per-file and table-level column types, writing the rows with the table-level types."""
    files = restore_landing_folder(spark, data_dir).files(spark)
    inferred_types = infer_types(files, hints={"customer_age": "string"})
    StoredTable(spark, new_scratch_path(spark, "typed_bronze")).replace(
        apply_inferred_types(files, inferred_types)
    )
    return inferred_types


def ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row audit summary of a bronze load, before any downstream processing."""
    return checks.ingestion_audit(bronze_rescue_ingest(spark, data_dir))


@self_contained
def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct header's drift from the expected schema, file count and first and last seen times."""
    return checks.header_drift(
        read_archived_headers(*read_landing_archive(spark, data_dir)), RAW_FIELDS
    )


@self_contained
def not_null_guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files with no null ``customer_id`` or ``product_id``, and return a per-file report."""
    table = StoredTable(spark, new_scratch_path(spark, "guarded"))
    bronze = _ingest_to_bronze(spark, data_dir, ColumnLayout(evolve=True))
    return checks.load_valid_files(
        bronze, ["customer_id", "product_id"], table, version=1
    )


def stream_new_files(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Run incremental ingestion three times: on the older files, after the rest arrive, and with no new files.

    Returns, for each file, the run that ingested it and its final row counts in bronze.
    """
    listing, lines = read_landing_archive(spark, data_dir)
    folder = new_scratch_path(spark, "new_files")
    is_before_first_run = col("modified_at") < first_run_at

    def run_ingestion(landing: CsvFolder) -> DataFrame:
        bronze = StoredTable(spark, f"{folder}/bronze")
        previous_version = bronze.version
        ingest_new_files(
            landing, ColumnLayout(evolve=True), bronze, f"{folder}/checkpoint"
        )
        appended_rows = bronze.read_appended(after=previous_version)
        return appended_rows.select(
            "source_file", _column_or_null(appended_rows, "sales_channel")
        )

    with cleaning_up(spark):
        initial_landing = restore_files(
            listing.filter(is_before_first_run), lines, new_temp_path(spark, "landing")
        )
        first_run_rows = run_ingestion(initial_landing)
        full_landing = restore_files(
            listing.filter(~is_before_first_run), lines, initial_landing
        )
        ingested_rows = union_with_labels(
            {
                1: first_run_rows,
                2: run_ingestion(full_landing),
                3: run_ingestion(full_landing),
            },
            "run_no",
        )

    file_stats = ingested_rows.groupBy("source_file").agg(
        F.max("run_no").alias("run_no"),
        count("*").alias("row_count"),
        count("sales_channel").alias("channel_rows"),
    )
    files = listing.select(col("file_name").alias("source_file"))
    return files.join(file_stats, "source_file", "left").fillna(
        0, ["row_count", "channel_rows"]
    )


def _ingest_to_bronze(
    spark: SparkSession, data_dir: str, layout: ColumnLayout
) -> DataFrame:
    folder = new_scratch_path(spark, "bronze")
    bronze = StoredTable(spark, f"{folder}/bronze")
    with cleaning_up(spark):
        ingest_new_files(
            restore_landing_folder(spark, data_dir),
            layout,
            bronze,
            f"{folder}/checkpoint",
        )
    return bronze.read()


def _column_or_null(bronze: DataFrame, name: str) -> Column:
    return col(name) if name in bronze.columns else lit(None).cast("string").alias(name)
