"""End-to-end medallion pipeline: ingest new files into bronze, clean them into silver, and refresh gold.

Only bronze has a streaming checkpoint. Each downstream table records the last bronze version it processed, so the
next run completes an interrupted one, and a run without new files is a no-op.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from tillhouse.functions.columns import quoted
from tillhouse.operators.audits import describe_columns, table_totals
from tillhouse.operators.sets import union_with_labels, union_results
from tillhouse.plans.bronze import preview, validate_bronze
from tillhouse.plans.design import Design, GoldTable, View
from tillhouse.plans.designs import DESIGNS
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import create_schemas, drop_schemas, publish_table
from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import MALFORMED_COLUMN, CsvFolder
from tillhouse.sources.layout import derive_clustered
from tillhouse.sources.scratch import cleaning_up
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.ingest import Source, ingest_new_files

Layer = Literal["bronze", "silver", "gold"]
LAYERS: tuple[Layer, ...] = ("bronze", "silver", "gold")
RULE_COUNTS = "rule_counts"

_GENERATION = "_generation_"


@dataclass(frozen=True)
class Target:
    """A warehouse location: the root folder for its tables and checkpoint, and the catalog schema of each layer."""

    folder: str
    bronze: str = "sales_bronze"
    silver: str = "sales_silver"
    gold: str = "sales_gold"

    @classmethod
    def prefixed(cls, folder: str, prefix: str) -> "Target":
        """Create a target whose schemas are named ``<prefix>_<layer>``."""
        return cls(folder, *(f"{prefix}_{layer}" for layer in LAYERS))

    @property
    def schemas(self) -> dict[Layer, str]:
        """The catalog schema name for each layer."""
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def set_up(self, spark: SparkSession) -> None:
        """Create the catalog schemas if they do not exist."""
        create_schemas(
            spark, self.schemas.values(), f"{Folder(spark, self.folder).uri}/schemas"
        )

    def tear_down(self, spark: SparkSession) -> None:
        """Drop the catalog schemas. Data files are retained, and the next run republishes them."""
        drop_schemas(spark, self.schemas.values())


def run_medallion(
    spark: SparkSession,
    source: str | Source,
    target: Target,
    design: str | Design = "standard",
    *,
    full_refresh: bool = False,
    through: Layer = "gold",
    max_rescued_share: float = 1.0,
    ingested_at: Literal["file", "load"] = "file",
) -> "Warehouse":
    """Incrementally load the warehouse at ``target`` from ``source``, by default a folder of CSV files.

    ``full_refresh`` resets all tables and checkpoint state and rebuilds from the source's current contents.
    ``through`` sets the last layer to run, so a load can be inspected before it moves downstream. The run also stops
    after bronze if the fraction of new rows that are malformed exceeds ``max_rescued_share``.

    ``ingested_at`` selects the timestamp for CSV rows: the file's timestamp, which is reproducible on rebuild, or the
    load time. With load time, a late-arriving file with an old timestamp still counts as the most recently loaded.
    """
    if through not in LAYERS:
        raise ValueError(
            f"Unknown layer {through!r}; choose one of {', '.join(LAYERS)}"
        )
    design = DESIGNS[design] if isinstance(design, str) else design
    source = CsvFolder(source) if isinstance(source, str) else source
    if ingested_at != "file" and (
        ingested_at != "load" or not isinstance(source, CsvFolder)
    ):
        raise ValueError(
            "ingested_at is either 'file' or, for a folder of CSV files, 'load'"
        )
    # Open the source to fail fast if it is missing, before a full refresh discards anything.
    source.stream(spark)
    if full_refresh or not Warehouse.exists(spark, target):
        warehouse = Warehouse.start(spark, target, design)
    else:
        warehouse = Warehouse(spark, target, design)
    if full_refresh:
        target.tear_down(spark)
    target.set_up(spark)
    if ingested_at == "load":
        source = replace(source, clock=warehouse.load_time())
    warehouse.land(source, max_rescued_share)
    if through != "bronze":
        warehouse.refine()
    if through == "gold":
        warehouse.refresh_gold()
    return warehouse


class Warehouse:
    """The tables stored at a target. Opening them has no side effects; ``design`` is only needed for custom designs."""

    def __init__(
        self, spark: SparkSession, target: Target, design: Design | None = None
    ):
        root = Folder(spark, target.folder)
        generation = root.highest_number(_GENERATION)
        if generation is None:
            raise FileNotFoundError(f"{target.folder} holds no warehouse")
        stored_design = root.read_text(f"{_GENERATION}{generation}")
        if design is not None and design.name != stored_design:
            raise ValueError(
                f"{target.folder} holds the {stored_design} design; changing it takes a full refresh"
            )
        self.spark = spark
        self.target = target
        self.design = design or DESIGNS[stored_design]
        *self._abandoned, self._home = (
            f"{root.uri}/generation_{number}" for number in range(1, generation + 1)
        )
        table_names = ("bronze", "silver", RULE_COUNTS, *self.design.gold)
        self.tables = {
            name: StoredTable(spark, f"{self._home}/{name}") for name in table_names
        }

    @staticmethod
    def exists(spark: SparkSession, target: Target) -> bool:
        """Return whether a warehouse has been initialized at the target."""
        return Folder(spark, target.folder).highest_number(_GENERATION) is not None

    @classmethod
    def start(cls, spark: SparkSession, target: Target, design: Design) -> "Warehouse":
        """Initialize an empty warehouse in a new generation folder, leaving earlier generations untouched."""
        root = Folder(spark, target.folder)
        root.write_text(
            f"{_GENERATION}{(root.highest_number(_GENERATION) or 0) + 1}", design.name
        )
        return cls(spark, target, design)

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table that is unaffected by later runs."""
        return self.tables[name].read()

    def current(self, name: str) -> DataFrame:
        """Return the current records of a history table, or all rows of any other table."""
        condition = (
            self.design.gold[name].current_when if name in self.design.gold else None
        )
        return self.read(name).filter(condition) if condition else self.read(name)

    def published(self, name: str) -> DataFrame:
        """Read a published gold table from the catalog."""
        return self.spark.table(f"{quoted(self.target.gold)}.{quoted(name)}")

    def preview(self, limit: int = 10) -> DataFrame:
        """Return up to ``limit`` arbitrary bronze rows for inspecting a load before it moves downstream."""
        return preview(self.read("bronze"), limit)

    def load_time(self) -> Column:
        """Return the timestamp for a new load: the current time, or just after the last load if that is later."""
        bronze = self.tables["bronze"]
        micros = time.time_ns() // 1000
        for slice_id in sorted(bronze.slices, reverse=True):
            if (
                last_micros := bronze.read([slice_id])
                .agg(F.max(unix_micros("ingested_at")))
                .first()[0]
            ) is not None:
                micros = max(micros, last_micros + 1)
                break
        return timestamp_micros(lit(micros))

    def land(self, source: Source, max_rescued_share: float = 1.0) -> None:
        """Ingest new files into bronze and validate the rows not yet processed into silver."""
        bronze = self.tables["bronze"]
        silver = self.tables["silver"]
        ingest_new_files(
            source,
            replace(self.design.layout, mark_malformed=True),
            bronze,
            f"{self._home}/checkpoint",
        )
        published_columns = [
            quoted(name) for name in bronze.schema.names if name != MALFORMED_COLUMN
        ]
        self._publish(
            "bronze",
            "bronze",
            "Order lines as they arrived: all text, with file lineage",
            published_columns,
        )
        if silver.version < bronze.version:
            validate_bronze(
                bronze.read_appended(after=silver.version), max_rescued_share
            )

    def refine(self) -> None:
        """Clean new bronze rows, append them to silver, and record pass and fail counts for each rule."""
        policy = self.design.policy
        version = self.tables["bronze"].version

        def build_silver(bronze_df: DataFrame) -> DataFrame:
            return derive_clustered(
                bronze_df, policy.silver, self.design.cluster_silver_by
            )

        def build_counts(bronze_df: DataFrame) -> DataFrame:
            return policy.rule_counts(bronze_df).withColumn(
                "bronze_version", lit(version)
            )

        run_concurrently(
            self.spark,
            [
                partial(
                    self._follow_bronze,
                    "silver",
                    build_silver,
                    f"Order lines cleaned by the {policy.name} policy",
                ),
                partial(
                    self._follow_bronze,
                    RULE_COUNTS,
                    build_counts,
                    "Rows that passed and failed each rule, run by run",
                ),
            ],
        )

    def refresh_gold(self) -> None:
        """Upsert new silver rows into dimensions and facts, and recompute stale views."""
        for stage in self.design.stages:
            with cleaning_up(self.spark):
                run_concurrently(
                    self.spark, [partial(self._refresh, table) for table in stage]
                )

    def report(self) -> DataFrame:
        """Report the layer, kind, total and current row counts, and net revenue of each built table from its files."""
        table_specs = [
            ("bronze", "raw", "bronze", None, None),
            ("silver", "cleaned", "silver", None, self.design.policy.net_column),
            *(
                ("gold", gold.kind, name, gold.current_when, gold.net_column)
                for name, gold in self.design.gold.items()
            ),
        ]
        return union_results(
            table_totals(self.read(name), current_when, net_column).select(
                lit(layer).alias("layer"),
                lit(kind).alias("table_kind"),
                lit(name).alias("table_name"),
                "*",
            )
            for layer, kind, name, current_when, net_column in table_specs
            if self.tables[name].exists
        )

    def data_dictionary(self) -> DataFrame:
        """List every published gold column with its data type, row count and null count."""
        return union_with_labels(
            {name: describe_columns(self.published(name)) for name in self.design.gold},
            "table_name",
        )

    def unused_folders(self) -> list[str]:
        """List the folders of earlier generations and superseded table versions, which a retention job may delete."""
        return [
            *self._abandoned,
            *(
                path
                for table in self.tables.values()
                for path in table.superseded_folders()
            ),
        ]

    def _follow_bronze(
        self, name: str, transform: Callable[[DataFrame], DataFrame], comment: str
    ) -> None:
        bronze = self.tables["bronze"]
        table = self.tables[name]
        if table.version < bronze.version:
            with cleaning_up(self.spark):
                table.append(
                    transform(bronze.read_appended(after=table.version)), bronze.version
                )
        self._publish("silver", name, comment)

    def _refresh(self, gold: GoldTable) -> None:
        silver = self.tables["silver"]
        table = self.tables[gold.name]
        if table.version < silver.version:
            if isinstance(gold.content, View):
                gold.content.catch_up(
                    table, silver, [self.current(name) for name in gold.content.inputs]
                )
            else:
                gold.content.catch_up(table, silver)
        self._publish("gold", gold.name, gold.comment, gold.shown)

    def _publish(
        self,
        layer: Layer,
        name: str,
        comment: str,
        columns: Sequence[str] | None = None,
    ) -> None:
        tags = {"layer": layer, "design": self.design.name}
        publish_table(
            self.tables[name], self.target.schemas[layer], name, comment, tags, columns
        )
