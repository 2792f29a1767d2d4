"""Approximate maximum inner product search using multiprobe cross-polytope locality-sensitive hashing (LSH)."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillhouse.functions.columns import quoted
from tillhouse.llm.arrays import list_array, flatten_lists
from tillhouse.llm.cross_polytope import CrossPolytope
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.scratch import pin, run_and_checkpoint

_PAIRS_SCHEMA = "query_id long, id long, score double"

_ROWS_PER_BATCH = 1024
_PRODUCTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchPlan:
    """Configuration for the LSH index.

    Each of the ``tables`` hash tables indexes every vector, with an average bucket size of about ``bucket_rows`` or
    less. The probe count is the smallest at which a sample of ``tuning_queries`` queries reaches the target ``recall``,
    measured against an exact search of all vectors. Buckets with more than ``tile_rows`` vectors or queries are split
    into tiles.
    """

    tables: int = 10
    bucket_rows: int = 512
    recall: float = 0.95
    tuning_queries: int = 256
    tile_rows: int = 1024
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    plan: SearchPlan = SearchPlan(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, among the candidates in its probed buckets.

    Both inputs need an integer ID column and a numeric array column. The result has ``query_id``, a 1-based ``rank``,
    the neighbour's ID and ``score``, the exact inner product in double precision. Ties go to the smaller ID, and
    self-matches are excluded. Queries with fewer than ``k`` results are retried with more probes, up to every bucket.

    Rows are ignored if their ID is null or their vector is null, zero, or has a null or non-finite component. Short
    vectors are zero-padded. Rows that share an ID are deduplicated, keeping the highest score.
    """
    valid_dfs = _select_valid_vectors(
        vectors, id_col, vector_col
    ), _select_valid_vectors(queries, id_col, vector_col)
    neighbours = run_and_checkpoint(
        vectors.sparkSession, lambda: _search(*valid_dfs, k, plan)
    )
    return neighbours.select("query_id", "rank", col("id").alias(id_col), "score")


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    ids = col(quoted(id_col)).cast("long")
    vectors = col(quoted(vector_col)).cast("array<double>")
    is_valid = forall(vectors, lambda x: F.abs(x) < math.inf) & exists(
        vectors, lambda x: x != 0
    )
    return (
        df.filter(ids.isNotNull() & is_valid)
        .select(ids.alias("id"), vectors.alias("vector"))
        .distinct()
    )


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, plan: SearchPlan
) -> DataFrame:
    # Duplicate vectors always tie, so only the k + 1 smallest IDs among them can appear in a result.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    vectors = pin(
        vectors.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    queries = pin(queries)
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    num_rows, dimensions, max_norm = vectors.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    results = _distinct_top_k(
        vectors.sparkSession.createDataFrame([], _PAIRS_SCHEMA), k
    )
    if not num_rows or queries.isEmpty():
        return results

    lsh = CrossPolytope.draw(
        dimensions + 1, plan.tables, num_rows // plan.bucket_rows, plan.seed
    )
    hasher = _InnerProductHasher(lsh, dimensions, max_norm)
    index = pin(_with_buckets(vectors, hasher.homes))
    num_probes = _tune_probe_count(index, queries, hasher, k, plan)
    while True:
        bucketed_queries = pin(
            _with_buckets(
                queries, lambda column, n=num_probes: hasher.probes(column, n)
            )
        )
        top_k = pin(
            _distinct_top_k(
                _find_candidates(
                    index, bucketed_queries, dimensions, k, plan.tile_rows
                ),
                k,
            )
        )
        completed_ids = top_k.filter(col("rank") == k).select(
            col("query_id").alias("id")
        )
        queries = pin(queries.join(completed_ids, "id", "left_anti"))
        if num_probes >= lsh.buckets or queries.isEmpty():
            return results.unionByName(top_k)
        results = results.unionByName(
            top_k.join(completed_ids.toDF("query_id"), "query_id", "left_semi")
        )
        num_probes *= 16


@dataclass(frozen=True)
class _InnerProductHasher:
    """Hashes vectors after mapping them to a unit sphere, where a smaller distance means a larger inner product.

    Indexed vectors are divided by the maximum norm (``longest``) and augmented with an extra coordinate that brings
    them to unit norm. That coordinate is 0 for queries.
    """

    hashes: CrossPolytope
    dimensions: int
    longest: float

    def homes(self, column: pa.Array) -> np.ndarray:
        scaled = _to_matrix(column, self.dimensions) / self.longest
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return self.hashes.probe(np.column_stack([scaled, extra_coordinate]), 1)

    def probes(self, column: pa.Array, num_probes: int) -> np.ndarray:
        matrix = _to_matrix(column, self.dimensions)
        norms = np.hypot.reduce(matrix, axis=1, keepdims=True, initial=0)
        return self.hashes.probe(matrix / np.where(norms > 0, norms, 1), num_probes)


def _to_matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    values, lengths = flatten_lists(column)
    matrix = np.zeros((len(column), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _with_buckets(
    df: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                sub_batch = batch.slice(start, _ROWS_PER_BATCH)
                buckets = bucket_fn(sub_batch["vector"])
                offsets = np.arange(len(sub_batch) + 1) * buckets[0].size
                yield sub_batch.append_column(
                    "buckets", list_array(offsets, buckets.ravel())
                )

    return map_batches(
        df, assign_buckets, "id long, vector array<double>, buckets array<long>"
    )


def _tune_probe_count(
    index: DataFrame,
    queries: DataFrame,
    hasher: _InnerProductHasher,
    k: int,
    plan: SearchPlan,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on a sample of the queries."""
    sample = (
        queries.dropDuplicates(["id"])
        .orderBy(xxhash64("id"))
        .limit(plan.tuning_queries)
        .toArrow()
        .sort_by("id")
    )

    def search_exact(batches: Batches) -> Batches:
        for batch in batches:
            yield from _exact_top_k(
                sample, pa.table(batch), hasher.dimensions, k
            ).to_batches()

    truth = _rank_top_k(
        map_batches(index.drop("buckets"), search_exact, _PAIRS_SCHEMA), k
    )
    truth = (
        index.join(broadcast(truth), "id")
        .select("query_id", "id", "buckets")
        .dropDuplicates(["query_id", "id"])
    )
    truth = truth.toArrow()
    if not len(truth):
        return hasher.hashes.buckets
    query_indices = np.searchsorted(
        sample["id"].to_numpy(), truth["query_id"].to_numpy()
    )
    true_buckets = flatten_lists(truth["buckets"].combine_chunks())[0].reshape(
        len(truth), plan.tables, 1
    )

    num_probes = 16
    while True:
        probed = hasher.probes(sample["vector"].combine_chunks(), num_probes)
        hits = np.concatenate(
            [
                (true_buckets[query_indices == i] == row).any(axis=1)
                for i, row in enumerate(probed)
            ]
        )
        meets_recall = np.flatnonzero(
            np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= min(plan.recall, 1)
        )
        if len(meets_recall):
            return int(meets_recall[0]) + 1
        num_probes *= 4


def _find_candidates(
    index: DataFrame, queries: DataFrame, dimensions: int, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's top candidates per probed bucket. Skewed buckets are split into separately searched tiles."""
    vectors, probes = (
        df.select("id", "vector", explode("buckets").alias("bucket"))
        for df in (index, queries)
    )
    tagged = vectors.select("bucket", lit(True).alias("member")).union(
        probes.select("bucket", lit(False))
    )
    tile_counts = tagged.groupBy("bucket").agg(
        ceil(count_if("member") / tile_rows).alias("member_tiles"),
        ceil(count_if(~col("member")) / tile_rows).alias("asker_tiles"),
    )
    skewed_buckets = pin(tile_counts.filter("member_tiles > 1 OR asker_tiles > 1"))

    def tile(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        this_count, other_count = (
            greatest(f"{side}_tiles", lit(1)) for side in (this_side, other_side)
        )
        return join_dimension(df, skewed_buckets, ["bucket"], "left").select(
            *df.columns,
            pmod(xxhash64("id", "vector"), this_count).alias(f"{this_side}_tile"),
            explode(sequence(lit(0), other_count - 1)).alias(f"{other_side}_tile"),
        )

    def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _exact_top_k(queries, vectors, dimensions, k)

    keys = ["bucket", "member_tile", "asker_tile"]
    cogrouped = (
        tile(probes, "asker", "member")
        .groupBy(*keys)
        .cogroup(tile(vectors, "member", "asker").groupBy(*keys))
    )
    return cogrouped.applyInArrow(search_tile, _PAIRS_SCHEMA)


def _exact_top_k(
    queries: pa.Table, vectors: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Find the exact top ``k`` vectors for each query by brute force.

    Candidates are selected by matrix multiplication. Its rounding error depends on the matrix shapes, so each
    candidate pair is rescored individually to give it the same score wherever it is found.
    """
    query_ids = queries["id"].to_numpy()
    ids = vectors["id"].to_numpy()
    left, right = (
        _to_matrix(table["vector"].combine_chunks(), dimensions)
        for table in (queries, vectors)
    )
    tolerance = (
        1e-12 * np.abs(left).sum(axis=1, keepdims=True) * np.abs(right).max(initial=0)
    )
    kth = max(len(ids) - k - (len(ids) - len(np.unique(ids))), 0)
    step = _PRODUCTS_PER_BATCH // (len(ids) + 1) + 1
    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    for start in range(0, len(query_ids) if len(ids) else 0, step):
        block = slice(start, start + step)
        not_self = query_ids[block, None] != ids
        products = np.where(not_self, left[block] @ right.T, -np.inf)
        threshold = np.partition(products, kth, axis=1)[:, [kth]] - tolerance[block]
        rows, columns = np.nonzero(not_self & (products >= threshold))
        chunks = np.array_split(
            np.arange(len(rows)), len(rows) * dimensions // _PRODUCTS_PER_BATCH + 1
        )
        scores = np.concatenate(
            [
                (left[block][rows[chunk]] * right[columns[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        results.append((query_ids[block][rows], ids[columns], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "id", "score"],
    )


def _distinct_top_k(pairs: DataFrame, k: int) -> DataFrame:
    return _rank_top_k(
        pairs.groupBy("query_id", "id").agg(F.max("score").alias("score")), k
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= k)
