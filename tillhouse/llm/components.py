"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from tillhouse.llm.tasks import materialize_small
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.scratch import release_checkpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes get no row of their own.

    ``edges`` has two columns of node IDs. Every node points to its smallest neighbor. Each iteration relinks its
    other neighbors to that one and applies pointer jumping to halve long paths. To avoid skew, a high-degree node's
    edges are never collected in one task: they are only aggregated with ``min`` or joined on a salted key.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    edges = materialize_small(edges.filter("node != parent"))
    while True:
        has_multiple_parents = (F.min("parent") != F.max("parent")).alias("forks")
        pointers = materialize_small(
            edges.groupBy("node").agg(
                F.min("parent").alias("root"), has_multiple_parents
            )
        )
        next_hops = join_dimension(
            pointers,
            pointers.selectExpr("node AS root", "root AS next"),
            ["root"],
            "left",
        )
        if (
            next_hops.agg(count_if(col("forks") | col("next").isNotNull())).first()[0]
            == 0
        ):
            release_checkpoints(edges)
            return pointers.select("node", "root")
        multi_parent_edges = join_dimension(edges, pointers.filter("forks"), ["node"])
        relinked_edges = multi_parent_edges.filter("parent != root").select(
            "parent", "root"
        )
        new_edges = materialize_small(
            next_hops.select("node", coalesce("next", "root").alias("parent")).union(
                relinked_edges
            )
        )
        release_checkpoints(edges, pointers)
        edges = new_edges
