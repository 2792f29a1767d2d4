"""Declarative warehouse definitions: bronze layout, cleaning policy and gold tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import month_start
from tillhouse.operators.runs import END
from tillhouse.plans.policy import CleaningPolicy
from tillhouse.sources.landing import ColumnLayout
from tillhouse.sources.scratch import pin
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.flows import FirstSeenFlow, Flow, History


@dataclass(frozen=True)
class View:
    """A materialized view over the current rows of the input tables, refreshed whenever new rows arrive.

    ``current_when`` is the SQL predicate that selects the open versions, if the view is a history. ``order_date``
    enables incremental refresh when the inputs are append-only order lines and each output row depends on a single
    month. It is a SQL expression for a date in that month, so that only affected months are recomputed.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    current_when: str | None = None
    order_date: str | None = None

    def catch_up(
        self, table: StoredTable, silver: StoredTable, inputs: Sequence[DataFrame]
    ) -> None:
        """Refresh the stored view to silver's current version. The inputs must already be at that version."""
        if self.order_date is None or not table.exists:
            table.replace(self.build(*inputs), silver.version)
            return
        appended_months = silver.read_appended(after=table.version).select(
            month_start("order_date").alias("month")
        )
        months = pin(appended_months.distinct())
        # The simple lower-bound predicate enables file skipping in the scan.
        is_recent = col("order_date") >= months.agg(F.min("month")).scalar()
        recomputed = self.build(
            *(
                df.filter(is_recent & month_start("order_date").isin(months))
                for df in inputs
            )
        )
        unchanged = table.read().join(
            months, month_start(expr(self.order_date)) == months["month"], "left_anti"
        )
        table.replace(unchanged.unionByName(recomputed), silver.version)


@dataclass(frozen=True)
class GoldTable:
    """A published table, defined by a flow from silver or a view. ``net_column`` holds its net revenue, if any."""

    name: str
    content: Flow | View
    comment: str
    net_column: str | None = None

    @property
    def kind(self) -> str:
        """The table type (dimension, fact or aggregate), inferred from the name prefix."""
        return {"dim": "dimension", "fact": "fact"}.get(
            self.name.split("_")[0], "aggregate"
        )

    @property
    def shown(self) -> list[str] | None:
        """SQL expressions for the columns exposed to readers, or None to expose all stored columns."""
        return None if isinstance(self.content, View) else self.content.shown

    @property
    def current_when(self) -> str | None:
        """The SQL predicate that selects the open versions, or None if the table is not a history."""
        if isinstance(self.content, View):
            return self.content.current_when
        return (
            f"{END} IS NULL"
            if isinstance(self.content, History | FirstSeenFlow)
            else None
        )


@dataclass(frozen=True)
class Design:
    """A complete warehouse definition. Gold is built in stages; tables within a stage are independent."""

    layout: ColumnLayout
    policy: CleaningPolicy
    stages: Sequence[Sequence[GoldTable]]
    cluster_silver_by: Sequence[str] = ()

    @property
    def name(self) -> str:
        """The design's name, taken from its cleaning policy."""
        return self.policy.name

    @property
    def gold(self) -> dict[str, GoldTable]:
        """The gold tables by name."""
        return {table.name: table for stage in self.stages for table in stage}
