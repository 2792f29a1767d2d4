"""Build and maintain a warehouse from a folder of CSV files."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tillhouse.plans.bronze import ingestion_audit
from tillhouse.plans.designs import DESIGNS
from tillhouse.plans.medallion import (
    LAYERS,
    RULE_COUNTS,
    Target,
    Warehouse,
    run_medallion,
)
from tillhouse.plans.policy import SAMPLE_ORDER
from tillhouse.plans.profile_report import exploratory_report
from tillhouse.session import build_session
from tillhouse.sources.export import export_sample
from tillhouse.sources.scratch import cleaning_up


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; see ``python -m tillhouse --help``."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with cleaning_up(spark):
        args.command(spark, Target(args.warehouse, *args.schemas), args)


def run(spark: SparkSession, target: Target, args: argparse.Namespace) -> None:
    """Ingest new CSV files and refresh the warehouse tables."""
    run_medallion(
        spark,
        args.source,
        target,
        args.design,
        full_refresh=args.full_refresh,
        through=args.through,
        max_rescued_share=args.max_rescued_share,
        ingested_at=args.ingested_at,
    )
    report(spark, target, args)


def report(spark: SparkSession, target: Target, args: argparse.Namespace) -> None:
    """Show row counts and revenue per table, and pass/fail counts per data quality rule."""
    warehouse = Warehouse(spark, target)
    _show_summary(
        warehouse.report().orderBy(
            array_position(lit(list(LAYERS)), col("layer")), "table_name"
        )
    )
    if warehouse.tables[RULE_COUNTS].exists:
        totals = [F.sum(name).alias(name) for name in ("passed_rows", "failed_rows")]
        _show_summary(
            warehouse.read(RULE_COUNTS)
            .groupBy("action", "rule_name")
            .agg(*totals)
            .orderBy("action", "rule_name")
        )


def inspect(spark: SparkSession, target: Target, args: argparse.Namespace) -> None:
    """Show an ingestion summary and a ten-row preview of the bronze table."""
    warehouse = Warehouse(spark, target)
    _show_summary(ingestion_audit(warehouse.read("bronze")))
    warehouse.preview().show()


def profile(spark: SparkSession, target: Target, args: argparse.Namespace) -> None:
    """Profile the bronze table, write the report as Parquet and show its alerts."""
    exploratory_report(Warehouse(spark, target).read("bronze")).write.parquet(
        args.output
    )
    _show_summary(
        spark.read.parquet(args.output)
        .filter("section = 'alert'")
        .orderBy("column_name", "metric")
    )


def sample(spark: SparkSession, target: Target, args: argparse.Namespace) -> None:
    """Export a deterministic sample of the silver table as CSV."""
    print(
        export_sample(
            Warehouse(spark, target).read("silver"),
            SAMPLE_ORDER,
            args.rows,
            args.output,
        )
    )


def unused(spark: SparkSession, target: Target, args: argparse.Namespace) -> None:
    """List the folders that are no longer referenced by any table."""
    for folder in Warehouse(spark, target).unused_folders():
        print(folder)


def tear_down(spark: SparkSession, target: Target, args: argparse.Namespace) -> None:
    """Drop the tables and their schemas from the catalog without deleting the data files."""
    target.tear_down(spark)


def _show_summary(summary_df: DataFrame) -> None:
    summary_df.show(1000, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for command in (run, report, inspect, profile, sample, unused, tear_down):
        name = command.__name__.replace("_", "-")
        commands[command] = subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "warehouse", help="the folder of the warehouse's tables and progress"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not left to spark-submit"
        )
        subparser.add_argument(
            "--schemas",
            nargs=3,
            default=(),
            metavar=tuple(map(str.upper, LAYERS)),
            help="the layers' catalog schemas",
        )

    commands[run].add_argument(
        "--source", required=True, help="the folder in which CSV files land"
    )
    commands[run].add_argument("--design", choices=DESIGNS, default="standard")
    commands[run].add_argument(
        "--full-refresh",
        action="store_true",
        help="forget all content and progress first",
    )
    commands[run].add_argument(
        "--through", choices=LAYERS, default="gold", help="the last layer to build"
    )
    commands[run].add_argument(
        "--max-rescued-share",
        type=float,
        default=1.0,
        help="stop after bronze if more of the new rows are malformed",
    )
    commands[run].add_argument(
        "--ingested-at",
        choices=("file", "load"),
        default="file",
        help="stamp rows with the file's time or the run's",
    )
    for command in (profile, sample):
        commands[command].add_argument(
            "--output", required=True, help="the folder to write to"
        )
    commands[sample].add_argument("--rows", type=int, default=1000)
    return parser
