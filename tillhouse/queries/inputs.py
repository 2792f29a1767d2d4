"""Input readers and output targets shared by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.medallion import Target
from tillhouse.plans.policy import CleaningPolicy
from tillhouse.sources.archive import restore_files
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.landing import CsvFolder
from tillhouse.sources.scratch import new_scratch_path, new_temp_path
from tillhouse.sources.tables import read_table


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines received so far."""
    return read_table(spark, data_dir, "order_feed")


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines from subsequent incremental loads."""
    return read_table(spark, data_dir, "order_arrivals")


def incremental_inboxes(data_dir: str) -> tuple[Inbox, Inbox]:
    """Return the raw streaming source before and after the incremental loads. Both read the data in place."""
    return Inbox.of_tables(data_dir, "order_feed"), Inbox.of_tables(
        data_dir, "order_feed", "order_arrivals"
    )


def silver(spark: SparkSession, data_dir: str, policy: CleaningPolicy) -> DataFrame:
    """Read the raw feed and apply the cleaning policy."""
    return policy.silver(read_feed(spark, data_dir))


def read_landing_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the listing of archived landing files and their lines."""
    return read_table(spark, data_dir, "landing_files"), read_table(
        spark, data_dir, "landing_lines"
    )


def restore_landing_folder(spark: SparkSession, data_dir: str) -> CsvFolder:
    """Restore the archived landing files to a temporary folder of CSV files."""
    return restore_files(
        *read_landing_archive(spark, data_dir), new_temp_path(spark, "landing")
    )


def scratch_target(spark: SparkSession, label: str) -> Target:
    """Return a target with a unique folder and schema names, isolating a job from real warehouses and earlier runs."""
    folder = new_scratch_path(spark, label)
    return Target.prefixed(folder, folder.rsplit("/", 1)[-1])
