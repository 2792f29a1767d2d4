"""Data profiling queries for the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date, year

from tillhouse.feed import (
    CATEGORICAL_FIELDS,
    DATE_FIELDS,
    NUMERIC_FIELDS,
    RAW_FIELDS,
    TEXT_FIELDS,
)
from tillhouse.functions.dates import utc_date
from tillhouse.operators import associations, distributions, profiling
from tillhouse.plans.policy import cast_feed
from tillhouse.plans.profile_report import exploratory_report
from tillhouse.queries.inputs import read_feed
from tillhouse.sources.scratch import self_contained


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null count, distinct count and most frequent value of each raw field."""
    return profiling.profile_columns(read_feed(spark, data_dir), RAW_FIELDS)


@self_contained
def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles for numeric fields and dates (as days since the Unix epoch)."""
    typed_feed = cast_feed(read_feed(spark, data_dir)).withColumns(
        {name: unix_date(name) for name in DATE_FIELDS}
    )
    return distributions.numeric_profile(typed_feed, [*NUMERIC_FIELDS, *DATE_FIELDS])


def profile_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximate distinct count for each raw field, per load year and overall."""
    return profiling.approx_distinct(
        read_feed(spark, data_dir),
        RAW_FIELDS,
        year(utc_date("ingested_at")),
        "load_period",
    )


def profile_approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric field, with error measured in rank."""
    return distributions.approx_quartiles(
        cast_feed(read_feed(spark, data_dir)), NUMERIC_FIELDS
    )


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each distinct raw value in the categorical fields."""
    return profiling.value_shares(read_feed(spark, data_dir), CATEGORICAL_FIELDS)


@self_contained
def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the numeric fields."""
    return distributions.histograms(
        cast_feed(read_feed(spark, data_dir)), NUMERIC_FIELDS
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the numeric fields."""
    return associations.correlations(
        cast_feed(read_feed(spark, data_dir)), NUMERIC_FIELDS
    )


@self_contained
def profile_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise association strength across the numeric and categorical fields."""
    return associations.associations(
        cast_feed(read_feed(spark, data_dir)), NUMERIC_FIELDS, CATEGORICAL_FIELDS
    )


@self_contained
def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate rows with their source file count and ingestion time range."""
    return profiling.duplicate_rows(
        read_feed(spark, data_dir), RAW_FIELDS, "source_file", "ingested_at"
    )


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of null fields."""
    return profiling.missing_patterns(read_feed(spark, data_dir), RAW_FIELDS)


def profile_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lengths, word counts, character classes and formatting issues in the text fields."""
    return profiling.text_statistics(
        profiling.value_counts(read_feed(spark, data_dir), TEXT_FIELDS)
    )


@self_contained
def profile_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report variable types, text statistics, missing-value patterns, interactions, associations and alerts."""
    return exploratory_report(read_feed(spark, data_dir))
