"""Near-duplicate detection: cluster documents with similar word shingle sets using bottom-k MinHash sketches.

1. Exact duplicates become one node. A node's sketch is its ``k`` smallest shingle hashes under a single hash function.
2. Similar nodes share most of their sketches, so each is indexed only under its rarest values (prefix filtering), and
   not at all if too many of them are unique to it. Boilerplate therefore never makes unrelated documents candidates.
3. Posting lists with the same smallest node form a neighbourhood, which receives each member's shingle set once. There,
   posting lists give overlaps, the union sketch filters, and the full sets verify. Only merges are emitted, not pairs.
4. A large neighbourhood is split into blocks. Each is first compared with the next, which connects a group of near
   duplicates in linear time. Only the nodes left outside that group are then compared with all other blocks.

A sketch value, neighbourhood or group may cover much of the corpus, so joins on them salt hot keys to handle skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.columns import quoted, unique_column_name
from tillhouse.llm.arrays import (
    list_array,
    flatten_lists,
    counts_to_offsets,
    concat_ranges,
    struct_array,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.sketches import SimilarityRule, merge_similar_sets, shingle_sets
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    materialize_small,
    iter_sorted_groups,
    text_column,
    with_text_results,
)
from tillhouse.operators.joins import join_dimension, join_with_prefilter
from tillhouse.sources.scratch import pin, run_and_checkpoint, release_checkpoints

# Approximate limits on shingles and nodes per block. A task holds two blocks in memory at a time.
_BLOCK_SHINGLES = 1 << 19
_BLOCK_NODES = 512


def group_near_duplicates(
    documents: DataFrame,
    resemblance: SimilarityRule = SimilarityRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each document to a near-duplicate group, returning one row per input row with the key and three columns.

    ``n_shingles`` is the size of its shingle set, ``component_id`` is the smallest key in its connected component, and
    ``kept`` is whether that is its own key. Null texts and texts without words match nothing. Rows with duplicate keys
    are each evaluated on their own text. Null keys sort last, and identify a group only if it has no other key.
    """
    rows = documents.select(
        col(quoted(key)).alias("key"), text_column(text).alias("text")
    )
    groups = run_and_checkpoint(
        rows.sparkSession, lambda: _group_texts(rows, resemblance)
    )
    fingerprints = rows.select("key", _fingerprint("text").alias("fingerprint"))
    component_id = when(col("size").isNull(), col("key")).otherwise(col("group_key"))
    return join_dimension(fingerprints, groups, ["fingerprint"], "left").select(
        col("key").alias(key),
        zeroifnull("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    resemblance: SimilarityRule = SimilarityRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest key in each :func:`group_near_duplicates` group.

    Identical rows are reduced to one. Documents without words match nothing, so they are all kept.
    """
    rows = documents.select(
        col(quoted(key)).alias("key"), text_column(text).alias("text")
    )
    duplicates = run_and_checkpoint(
        rows.sparkSession, lambda: _group_texts(rows, resemblance).filter("NOT leads")
    )
    dedup_col = unique_column_name(documents, "_identity")
    rank_col = unique_column_name(documents, "_rank")
    fallback_key = concat_ws(
        "", lit("no words in text "), col(quoted(key)).cast("string")
    ).cast("binary")
    dedup_window = Window.partitionBy(dedup_col).orderBy(
        col(quoted(key)).asc_nulls_last()
    )
    return (
        documents.withColumn(
            dedup_col,
            when(_has_words(text), _fingerprint(text)).otherwise(fallback_key),
        )
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(
            duplicates.select(col("fingerprint").alias(dedup_col)),
            dedup_col,
            "left_anti",
        )
        .drop(dedup_col, rank_col)
    )


def _fingerprint(text: str) -> Column:
    return unhex(md5(text_column(text)))


def _has_words(text: str) -> Column:
    return text_column(text).rlike(r"[^\x20\x09-\x0D]")


def _group_texts(rows: DataFrame, resemblance: SimilarityRule) -> DataFrame:
    """Return each distinct non-blank text's fingerprint, size, group key and whether it represents its group."""
    texts = rows.withColumn("fingerprint", _fingerprint("text"))
    nodes = pin(
        _with_shingles(texts, resemblance.shingle_words, resemblance.sketch_size)
        .filter("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("key"),
            first("size").alias("size"),
            first("values").alias("values"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    neighbourhoods = _build_neighbourhoods(nodes, resemblance)
    candidates = materialize_small(
        nodes.select("node", "fingerprint").join(neighbourhoods, "node", "left_semi")
    )
    candidate_texts = join_with_prefilter(
        texts.drop("key"), candidates, ["fingerprint"], "inner"
    ).dropDuplicates(["node"])
    shingles = pin(
        _with_shingles(candidate_texts, resemblance.shingle_words).select(
            "node", "values"
        )
    )

    members = _join_roots(
        nodes.drop("values"), _find_group_roots(neighbourhoods, shingles, resemblance)
    )
    representative = F.min(struct(col("key").isNull(), "key", "fingerprint")).alias(
        "leader"
    )
    return join_dimension(
        members,
        materialize_small(members.groupBy("root").agg(representative)),
        ["root"],
    ).selectExpr(
        "fingerprint",
        "size",
        "leader.key AS group_key",
        "leader.fingerprint = fingerprint AS leads",
    )


def _with_shingles(
    texts: DataFrame, width: int, sketch_size: int | None = None
) -> DataFrame:
    """Add each text's shingle set ``size`` and ascending hash ``values``, truncated to ``sketch_size`` if given."""

    def compute_shingles(column: pa.Array) -> pa.StructArray:
        hashes, offsets = shingle_sets(column, width)
        sizes = np.diff(offsets)
        counts = sizes if sketch_size is None else np.minimum(sizes, sketch_size)
        selected_hashes = hashes[concat_ranges(offsets[:-1], counts)]
        return struct_array(
            {
                "size": sizes,
                "values": list_array(counts_to_offsets(counts), selected_hashes),
            }
        )

    return with_text_results(
        texts, compute_shingles, "size long, values array<long>", "text"
    )


def _build_inverted_index(nodes: DataFrame, resemblance: SimilarityRule) -> DataFrame:
    """Index each node under the sketch values that could be the rarest shared with a match, with their rarity rank."""
    entries = nodes.select("node", "size", explode("values").alias("value"))
    shared_values = materialize_small(
        entries.groupBy("value").count().filter("count > 1")
    )
    values_by_frequency = sort_array(collect_list(struct("count", "value")))[
        "value"
    ].alias("shared")

    # A matching pair differs in few shingles, which for short texts is a tighter bound than the statistical one.
    max_mismatches = floor(col("size") * (1 / resemblance.threshold - 1) + 1e-6)
    num_unique = least("size", lit(resemblance.sketch_size)) - size("shared")
    prefix_length = (
        least(max_mismatches, lit(int(resemblance.tolerances[resemblance.sketch_size])))
        + 1
        - num_unique
    )
    postings = materialize_small(
        join_dimension(entries, shared_values, ["value"])
        .groupBy("node", "size")
        .agg(values_by_frequency)
        .filter(prefix_length > 0)
        .select(
            "node",
            "size",
            num_unique.alias("unique"),
            posexplode(F.slice("shared", 1, prefix_length.cast("int"))),
        )
        .selectExpr("col AS value", "node", "size", "unique + pos AS rarer")
    )
    release_checkpoints(shared_values)
    return postings


def _build_neighbourhoods(nodes: DataFrame, resemblance: SimilarityRule) -> DataFrame:
    """Group the nodes of all posting lists that have the same smallest node, their ``hub``."""
    postings = _build_inverted_index(nodes, resemblance)
    threshold = resemblance.threshold
    posting_stats = postings.groupBy("value").agg(
        F.min("node"), F.max("node"), F.min("size"), F.max("size")
    )
    hubs = materialize_small(
        posting_stats.toDF("value", "hub", "last", "least", "most").filter("hub < last")
    )
    # Positional filter: a pair that first co-occurs in a posting list shares no rarer value, and the set sizes in
    # that list bound how many such unshared values there can be.
    size_slack = greatest(
        col("size") - threshold * col("least"), col("most") - threshold * col("size")
    )
    is_candidate = col("rarer") <= size_slack / (1 + threshold) + 1e-6
    members = join_dimension(postings, hubs, ["value"]).filter(is_candidate)
    return materialize_small(members.select("hub", "node", "size").distinct())


def _find_group_roots(
    neighbourhoods: DataFrame, shingles: DataFrame, resemblance: SimilarityRule
) -> DataFrame:
    """Return the connected component root of each matched node."""
    num_blocks = ceil(F.sum(_block_fraction())).alias("blocks")
    block_counts = materialize_small(
        neighbourhoods.groupBy("hub").agg(num_blocks).filter("blocks > 2")
    )
    singletons = neighbourhoods.withColumn("root", col("node"))
    members = join_dimension(singletons, block_counts, ["hub"], "left").fillna(
        1, "blocks"
    )
    block = _assign_block("blocks")
    ring_tiles = members.withColumn(
        "tiles", array_distinct(array(block, (block + 1) % col("blocks")))
    )
    roots = connected_components(_search(ring_tiles, shingles, resemblance))
    # With up to three blocks, comparing adjacent blocks in a ring already covers every pair.
    large_hubs = block_counts.filter("blocks > 3")
    if large_hubs.isEmpty():
        return roots
    remaining_tiles = _build_remaining_tiles(
        _join_roots(
            join_dimension(neighbourhoods, large_hubs, ["hub"], "left_semi"), roots
        )
    )
    return connected_components(
        _search(remaining_tiles, shingles, resemblance).union(roots)
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles (block pairs) comparing nodes outside a neighbourhood's largest group with it and with each other."""
    groups = members.groupBy("hub", "root").agg(F.sum(_block_fraction()).alias("load"))
    layouts = groups.groupBy("hub").agg(
        max_by("root", "load").alias("largest"),
        ceil(F.max("load")).alias("inner_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
    )
    is_outside = col("root") != col("largest")
    outer_blocks = col("outer_blocks")
    block = when(is_outside, _assign_block("outer_blocks")).otherwise(
        outer_blocks + _assign_block("inner_blocks")
    )
    num_blocks = outer_blocks + col("inner_blocks")
    other_blocks = array_remove(
        sequence(lit(0), when(is_outside, num_blocks).otherwise(outer_blocks) - 1),
        block,
    )
    tiles = transform(
        other_blocks,
        lambda other: least(block, other) * num_blocks + greatest(block, other),
    )
    return join_dimension(
        members, materialize_small(layouts.filter("outer_blocks > 0")), ["hub"]
    ).withColumn("tiles", tiles)


def _search(
    members: DataFrame, shingles: DataFrame, resemblance: SimilarityRule
) -> DataFrame:
    """Compare the shingle sets within each tile and return the roots to merge."""

    def search_tiles(batches: Batches) -> Batches:
        for _, tile_batches in iter_sorted_groups(batches, "hub", "tile"):
            tile = pa.concat_batches(list(tile_batches))
            roots, group_ids = np.unique(tile["root"].to_numpy(), return_inverse=True)
            if len(roots) > 1:
                new_roots = roots[
                    merge_similar_sets(
                        *flatten_lists(tile["values"]), group_ids, resemblance
                    )
                ]
                yield pa.record_batch(
                    {
                        "root": roots[new_roots != roots],
                        "merged": new_roots[new_roots != roots],
                    }
                )

    rows = members.select("node", "hub", "tiles", "root").join(shingles, "node")
    rows = rows.select(
        "hub", explode("tiles").alias("tile"), "root", "values"
    ).repartition("hub", "tile")
    return map_batches(
        rows.sortWithinPartitions("hub", "tile"), search_tiles, "root long, merged long"
    )


def _join_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return materialize_small(
        rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )


def _block_fraction() -> Column:
    return greatest(col("size") / _BLOCK_SHINGLES, lit(1 / _BLOCK_NODES))


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))
