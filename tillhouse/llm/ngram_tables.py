"""Hash-partitioned n-gram tables and lookup joins against them.

A corpus has several n-grams per word, so one Spark row per n-gram would take many times the size of the text. Instead,
each row carries a varint-encoded ``block`` of all the n-grams, or all their entries, that one input chunk sends to one
shard. N-grams are deduplicated within each chunk so that frequent ones do not skew any shard.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillhouse.llm.arrays import (
    KeyIndex,
    hash_combine,
    counts_to_offsets,
    counts_to_group_ids,
    run_offsets,
    argsort_uint64,
)
from tillhouse.llm.tasks import Batches, map_batches, iter_sorted_groups
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import pin

BLOCK_SCHEMA = "n int, shard int, chunk long, block binary"

ArraysByOrder = Mapping[int, np.ndarray]


def pack_varints(
    matrix: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Varint-encode an unsigned matrix as one block, or one per group of rows: seven bits per byte, low bits first."""
    values = matrix.ravel()
    sizes = np.ones(len(values), np.uint8)
    large = np.flatnonzero(values >> 21)
    sizes += values >= 1 << 7
    sizes += values >= 1 << 14
    sizes[large] += np.searchsorted(
        1 << np.arange(21, 64, 7, dtype=np.uint64), values[large], "right"
    ).astype("u1")
    byte_offsets = counts_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 128
        pending = np.flatnonzero(values >= 128)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    data[byte_offsets[1:] - 1] &= 127
    bounds = byte_offsets[
        [0, -1] if offsets is None else offsets * matrix.shape[1]
    ].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )


def unpack_varints(blocks: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint blocks into a single matrix and return it with the row offsets of each block."""
    if not len(blocks):
        return np.zeros((0, width), np.uint64), np.zeros(1, np.int64)
    blocks = blocks.cast(pa.large_binary())
    _, bounds, data = blocks.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        blocks.offset : blocks.offset + len(blocks) + 1
    ]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.uint64)
    sizes = np.diff(end_positions, prepend=-1)
    pending, bytes_read = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[sizes[pending] > bytes_read]
    return (
        values.reshape(-1, width),
        np.searchsorted(end_positions, bounds - bounds[0]) // width,
    )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash key for each row of word IDs."""
    return hash_combine(*ngrams.T)


class ShardedNgrams:
    """Deduplicated n-grams sorted by shard. ``places`` maps each input row to its deduplicated row."""

    def __init__(self, ngrams: np.ndarray, shards: int):
        keys = hash_ngrams(ngrams)
        order = argsort_uint64(keys)
        runs = run_offsets(keys.take(order))
        unique_indices = order.take(runs[:-1])
        self.ngrams = ngrams.take(unique_indices, axis=0)
        self.places = np.empty_like(order)
        self.places[order] = counts_to_group_ids(np.diff(runs))
        shard_ids = (keys.take(unique_indices) >> 32) * shards >> 32
        self._offsets = run_offsets(shard_ids)
        self._shards = shard_ids[self._offsets[:-1]].astype(np.int32)

    def sums(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return the count or total weight of each distinct n-gram, reinterpreted as uint64 for storage in a block."""
        return np.bincount(self.places, weights).view(np.uint64)

    def blocks(self, *columns: np.ndarray, chunk: int = 0) -> pa.RecordBatch:
        """Return one row per shard, with its n-grams and any extra ``columns`` packed into a block."""
        return pa.record_batch(
            {
                "n": np.full(len(self._shards), self.ngrams.shape[1], np.int32),
                "shard": self._shards,
                "chunk": np.full(len(self._shards), chunk, np.int64),
                "block": pack_varints(
                    np.column_stack([self.ngrams, *columns]), self._offsets
                ),
            }
        )


def map_shards(
    dfs: Iterable[DataFrame],
    shard_fn: Callable[[int, int, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Stream the rows of each n-gram order and shard, sorted by chunk, through ``shard_fn(n, shard, batches)``."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    partitions = shuffle_partitions(combined.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        for (n, shard), shard_batches in iter_sorted_groups(batches, "n", "shard"):
            yield from shard_fn(n, shard, shard_batches)

    partitioned = combined.repartitionById(
        partitions, col("shard") % partitions
    ).sortWithinPartitions("shard", "n", "chunk")
    return map_batches(partitioned, process_partition, schema)


def as_leading_chunk(table: DataFrame) -> DataFrame:
    """Assign chunk -1 to a table's rows (one per order and shard) so that they sort first in :func:`map_shards`."""
    return table.select(
        "n", "shard", lit(-1).cast("long").alias("chunk"), "block", "entries"
    )


def encode_shard(
    shard: int, ngrams: np.ndarray, entries: np.ndarray
) -> dict[str, pa.Array]:
    """Encode a shard as one table row. N-grams are sorted by their first word ID, which is delta-encoded."""
    # Cast to double so that both small and large IDs differ in their high bits.
    order = argsort_uint64(ngrams[:, 0].astype(np.float64).view(np.uint64))
    deltas = ngrams.take(order, axis=0)
    deltas[1:, 0] = np.diff(deltas[:, 0])
    n, shard = (pa.array([value], pa.int32()) for value in (ngrams.shape[1], shard))
    return {
        "n": n,
        "shard": shard,
        "block": pack_varints(deltas),
        "entries": pack_varints(entries.take(order, axis=0)),
    }


def decode_shard(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode one table row into its n-grams and entries."""
    ngrams, _ = unpack_varints(row["block"], row["n"][0].as_py())
    ngrams[:, 0] = np.cumsum(ngrams[:, 0])
    return ngrams, unpack_varints(row["entries"], 1)[0].reshape(len(ngrams), -1)


def join_entries(
    chunks: DataFrame,
    extract_ngrams: Callable[[pa.RecordBatch], ArraysByOrder],
    table: DataFrame,
    widths: Mapping[int, int],
    shards: int,
    build_result: Callable[[pa.RecordBatch, ArraysByOrder], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Look up each chunk's n-grams in ``table`` and return the output of ``build_result(chunk, entries)``.

    ``chunks`` must be materialised, with one row per ``chunk`` ID. ``extract_ngrams`` returns the n-grams to look up
    for a chunk, keyed by order. ``entries`` has a row of ``widths[n]`` values per n-gram, all zeros if it is unmatched.
    """

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for row, chunk_id in enumerate(batch["chunk"].to_pylist()):
                for ngrams in extract_ngrams(batch.slice(row, 1)).values():
                    yield ShardedNgrams(ngrams, shards).blocks(chunk=chunk_id)

    def look_up(n: int, _: int, batches: Batches) -> Batches:
        default_entry = np.zeros((1, widths[n]), np.uint64)
        index = KeyIndex(np.zeros(0, np.uint64))
        entries = default_entry
        for batch in batches:
            if batch["entries"][0].is_valid:
                ngrams, stored = decode_shard(batch[:1])
                index = KeyIndex(hash_ngrams(ngrams))
                entries = np.vstack([stored, default_entry])
                batch = batch[1:]
            requested, offsets = unpack_varints(batch["block"], n)
            entry_blocks = pack_varints(
                entries.take(index.find(hash_ngrams(requested)), axis=0), offsets
            )
            yield batch.select(["n", "shard", "chunk"]).append_column(
                "block", entry_blocks
            )

    def merge_responses(batches: Batches) -> Batches:
        for _, chunk_batches in iter_sorted_groups(batches, "chunk"):
            rows = pa.concat_batches(list(chunk_batches))
            chunk = pa.RecordBatch.from_struct_array(rows["work"][:1])
            chunk_responses = rows[1:]
            entries = {}
            for n, ngrams in extract_ngrams(chunk).items():
                start, stop = np.searchsorted(
                    chunk_responses["n"].to_numpy(), [n, n + 1]
                )
                decoded, _ = unpack_varints(
                    chunk_responses["block"][start:stop], widths[n]
                )
                entries[n] = decoded.take(ShardedNgrams(ngrams, shards).places, axis=0)
            yield build_result(chunk, entries)

    table_rows = as_leading_chunk(table.filter(col("n").isin(*widths)))
    responses = pin(
        map_shards(
            [map_batches(chunks, build_requests, BLOCK_SCHEMA), table_rows],
            look_up,
            BLOCK_SCHEMA,
        )
    )
    rows = responses.unionByName(
        chunks.select("chunk", struct("*").alias("work")), allowMissingColumns=True
    )
    return map_batches(
        rows.repartition("chunk").sortWithinPartitions("chunk", "n", "shard"),
        merge_responses,
        schema,
    )
