"""A word n-gram language model with Good-Turing discounting and Katz backoff, trained and evaluated on Spark.

    P(w | h) = d(c(hw)) * c(hw) / c(h)    if hw was seen,
               backoff(h) * P(w | h')     if not, where h' is h without its first word.

``backoff(h)`` redistributes exactly the mass removed by the discounts ``d``, so every distribution sums to 1. The mass
discounted from unigrams goes to a single out-of-vocabulary (OOV) class. No n-grams are pruned.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from tillhouse.functions.columns import quoted
from tillhouse.llm.arrays import KeyIndex, counts_to_offsets, concat_ranges, sum_groups
from tillhouse.llm.ngram_tables import (
    BLOCK_SCHEMA,
    ArraysByOrder,
    ShardedNgrams,
    hash_ngrams,
    as_leading_chunk,
    pack_varints,
    map_shards,
    decode_shard,
    encode_shard,
    unpack_varints,
    join_entries,
)
from tillhouse.llm.tasks import Batches, map_texts, text_column
from tillhouse.llm.text import hash_words
from tillhouse.session import preferring, shuffle_partitions
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import pin, run_and_checkpoint

# Code of the end-of-text token, which also serves as the context for the first word of the next text.
END = 0
# Column indices of an entry. Highest-order n-grams are never contexts, so they only have COUNT.
COUNT, TOTAL, LOG_BACKOFF = range(3)

_TABLE = "n int, shard int, block binary, entries binary"
_SCORES = "n_tokens long, n_known long, unigram_score double, score double"

_CHUNK_BYTES = 4 << 20
_TOKENS_PER_SHARD = 1 << 20
_SHORT_CODES = 1 << 20


class WordCodes:
    """Maps words to integer codes: a rank for frequent words, which packs into few bytes, and a hash for the rest."""

    def __init__(self, frequent_words: np.ndarray):
        self.frequent = frequent_words
        self._ranks = KeyIndex(frequent_words)

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Encode texts as one flat token array with a leading ``END``."""
        word_hashes, counts = hash_words(texts)
        ranks = self._ranks.find(word_hashes) + 1
        offsets = counts_to_offsets(counts + 1)
        tokens = np.full(offsets[-1] + 1, END, np.uint64)
        tokens[concat_ranges(offsets[:-1] + 1, counts)] = np.where(
            ranks > 0, ranks.view(np.uint64), word_hashes >> 2 | 1 << 62
        )
        return tokens


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discount ratios for the low counts of each order, plus the resulting unigram total and OOV mass."""

    ratios: ArraysByOrder
    unigram_total: float
    unknown_share: float

    @classmethod
    def estimate(cls, counts_of_counts: ArraysByOrder, tokens: int) -> Self:
        """Estimate discounts from the number of n-grams of each order seen 0, 1, ... k + 1 times.

        Counts above ``k`` are not discounted. Neither are counts whose ratio falls outside (0, 1), which happens in
        tiny or highly repetitive corpora.
        """
        ratios = {}
        for n, histogram in counts_of_counts.items():
            mass = histogram * np.arange(len(histogram), dtype=np.float64)
            with np.errstate(divide="ignore", invalid="ignore"):
                cutoff_ratio = mass[-1] / mass[1]
                ratio = (mass[2:] / mass[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
            ratios[n] = np.concatenate(
                [[1], np.where((ratio > 1e-6) & (ratio < 1 - 1e-6), ratio, 1), [1]]
            )
        backoff_mass = (
            counts_of_counts[1] * np.arange(len(counts_of_counts[1])) * (1 - ratios[1])
        ).sum()
        total, backoff_mass = _reserve_backoff_mass(tokens, backoff_mass)
        return cls(ratios, float(total), float(backoff_mass / total))

    def applied(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of order ``n``."""
        return counts * self.ratios[n].take(counts.view(np.int64), mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``table`` is materialized, with one row of n-grams and their entries per order and shard."""

    table: DataFrame
    order: int
    shards: int
    codes: Broadcast
    discounts: Discounts
    tokens: int
    vocabulary: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 2,
        text: str = "text",
        max_discounted: int = 5,
    ) -> Self:
        """Fit the model by counting all n-grams up to the given order.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null texts are
        treated as empty, and rows are not deduplicated. The model stays distributed: only the discounts and the
        hashes of at most a million frequent words are held on the driver.
        """
        if order < 1:
            raise ValueError("The order must be at least 1.")
        spark = documents.sparkSession
        texts = documents.select(text_column(text).alias("text"))
        word_counts = (
            run_and_checkpoint(spark, lambda: _count_frequent_words(texts))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        codes = spark.sparkContext.broadcast(
            WordCodes(word_counts["word"].drop_null().to_numpy())
        )
        num_partitions = shuffle_partitions(spark)
        shards = num_partitions * (
            int(word_counts["count"].to_numpy().sum())
            // (num_partitions * _TOKENS_PER_SHARD)
            + 1
        )

        counts = _materialize(
            spark, lambda: _count(texts, codes, order, shards, max_discounted)
        )
        histogram_aggs = [
            F.sum(col("spectrum")[count]) for count in range(max_discounted + 2)
        ]
        observed = {
            n: rest
            for n, *rest in counts.groupBy("n")
            .agg(F.sum("uses"), F.sum("size"), *histogram_aggs)
            .collect()
        }
        stats = {
            n: observed.get(n, [0] * (2 + len(histogram_aggs)))
            for n in range(1, order + 1)
        }
        tokens, vocab_size = stats[1][:2]
        discounts = Discounts.estimate(
            {n: np.array(row[2:]) for n, row in stats.items()}, tokens
        )

        tables = {
            n: counts.filter(col("n") == n).select("n", "shard", "block", "entries")
            for n in stats
        }
        for n in range(1, order):
            tables[n] = _materialize(
                spark, lambda n=n: _add_backoff_weights(tables, n, shards, discounts)
            )
        return cls(
            reduce(DataFrame.union, tables.values()),
            order,
            shards,
            codes,
            discounts,
            tokens,
            vocab_size,
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory for reuse. Until saved, a fitted model exists only in scratch storage."""
        folder = Folder(self.table.sparkSession, path)
        discounts = self.discounts
        self.table.write.parquet(f"{path}/ngrams", partitionBy="n", compression="zstd")
        metadata = {
            name: getattr(self, name)
            for name in ("order", "shards", "tokens", "vocabulary")
        }
        ratios = [discounts.ratios[n].tolist() for n in range(1, self.order + 1)]
        payload = [
            metadata,
            ratios,
            discounts.unigram_total,
            discounts.unknown_share,
            self.codes.value.frequent.tolist(),
        ]
        folder.write_text("model.json", json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        metadata, ratios, total, unknown_share, frequent_words = json.loads(
            Folder(spark, path).read_text("model.json")
        )
        return cls(
            table=spark.read.schema(_TABLE).parquet(f"{path}/ngrams"),
            codes=spark.sparkContext.broadcast(
                WordCodes(np.array(frequent_words, np.int64))
            ),
            discounts=Discounts(
                dict(enumerate(map(np.array, ratios), start=1)), total, unknown_share
            ),
            **metadata,
        )

    def score(
        self,
        documents: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        smoothing: float = 0.1,
    ) -> DataFrame:
        """Score each document, returning one row per input row with the key and four result columns.

        ``score`` is the log10 probability of the text, including its end-of-text token, and is always finite.
        ``n_tokens`` counts its tokens and ``n_known`` those seen in training. ``unigram_score`` is a baseline: the
        log10 probability under a unigram model with additive ``smoothing``. Null texts are treated as empty, and keys
        may be null or duplicated. A model fitted on empty input treats every word as OOV and scores every text 0.
        """
        input_df = documents.select(
            col(quoted(key)).alias("key"), text_column(text).alias("text")
        )
        key_type = input_df.schema["key"].dataType.simpleString()
        codes = self.codes
        order = self.order
        discounts = self.discounts
        smoothed_total = self.tokens + smoothing * (self.vocabulary + 1)

        def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys = pa.ListArray.from_arrays([0, len(batch)], batch["key"])
            return pa.record_batch(
                {
                    "keys": keys,
                    "tokens": pack_varints(codes.value.encode(batch["text"])[:, None]),
                }
            )

        def extract_ngrams(chunk: pa.RecordBatch) -> ArraysByOrder:
            tokens = unpack_varints(chunk["tokens"], 1)[0].ravel()
            return {n: _ngrams(tokens, n) for n in range(1, order + 1)}

        def score_chunk(
            chunk: pa.RecordBatch, entries: ArraysByOrder
        ) -> pa.RecordBatch:
            offsets = np.flatnonzero(
                unpack_varints(chunk["tokens"], 1)[0].ravel() == END
            )
            counts = entries[1][1:, COUNT]
            return pa.record_batch(
                {
                    "key": chunk["keys"].flatten(),
                    "n_tokens": np.diff(offsets),
                    "n_known": sum_groups(counts > 0, offsets),
                    "unigram_score": np.add.reduceat(
                        np.log10((counts + smoothing) / smoothed_total), offsets[:-1]
                    ),
                    "score": np.add.reduceat(
                        _log_probabilities(order, entries, discounts), offsets[:-1]
                    ),
                }
            )

        def compute_scores() -> DataFrame:
            encoded = map_texts(
                input_df,
                encode_batch,
                f"keys array<{key_type}>, tokens binary",
                _CHUNK_BYTES,
            )
            chunks = pin(encoded.withColumn("chunk", monotonically_increasing_id()))
            widths = {n: 3 if n < order else 1 for n in range(1, order + 1)}
            return join_entries(
                chunks,
                extract_ngrams,
                self.table,
                widths,
                self.shards,
                score_chunk,
                f"key {key_type}, {_SCORES}",
            )

        return _materialize(input_df.sparkSession, compute_scores).withColumnRenamed(
            "key", key
        )


def _materialize(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    # Blocks contain few repeated sequences, so they only compress under a codec with entropy coding.
    with preferring(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        return run_and_checkpoint(spark, job)


def _log_probabilities(
    n: int, entries: ArraysByOrder, discounts: Discounts
) -> np.ndarray:
    """Evaluate the Katz recursion for all tokens at once. A context is the (n-1)-gram ending at the previous token."""
    if n == 1:
        totals = discounts.unigram_total
        backoff_log_probs = np.log10(discounts.unknown_share)
    else:
        contexts = entries[n - 1][:-1]
        totals = contexts[:, TOTAL]
        backoff_log_probs = contexts[:, LOG_BACKOFF].view(
            np.float64
        ) + _log_probabilities(n - 1, entries, discounts)
    counts = entries[n][1:, COUNT]
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            counts > 0,
            np.log10(discounts.applied(n, counts) / totals),
            backoff_log_probs,
        )


def _ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Return the n-gram ending at each token. Those with an interior ``END`` span two texts and are never counted."""
    return sliding_window_view(np.pad(tokens, (n - 1, 0), constant_values=END), n)


def _reserve_backoff_mass(
    totals: np.ndarray, backoff_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reserve a pseudocount of 1 where discounting leaves no backoff mass, so no word has zero probability."""
    return totals + (backoff_mass == 0), backoff_mass + (backoff_mass == 0)


def _count_frequent_words(texts: DataFrame) -> DataFrame:
    """Count each word that gets a short code, and aggregate all other words into one row with a null word."""

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = np.unique_counts(hash_words(batch["text"])[0].view(np.int64))
        return pa.record_batch({"word": words, "count": counts})

    partial_counts = map_texts(
        texts, count_words, "word long, count long", _CHUNK_BYTES
    )
    word_counts = pin(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    log2_bucket = floor(log2("count"))
    bucket_sizes = dict(word_counts.groupBy(log2_bucket).count().collect())
    cutoffs = [
        low
        for low in bucket_sizes
        if sum(size for bucket, size in bucket_sizes.items() if bucket >= low)
        <= _SHORT_CODES
    ]
    is_frequent = log2_bucket >= min(cutoffs, default=64)
    infrequent_total = word_counts.filter(~is_frequent).agg(
        lit(None).cast("long"), zeroifnull(F.sum("count"))
    )
    return word_counts.filter(is_frequent).union(infrequent_total)


def _count(
    texts: DataFrame, codes: Broadcast, order: int, shards: int, max_discounted: int
) -> DataFrame:
    """Build the n-gram count table. Each row also has its distinct and total counts and a histogram of low counts."""

    def count_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = codes.value.encode(batch["text"])
        blocks = []
        for n in range(1, order + 1):
            ngrams = _ngrams(tokens, n)[1:]
            sharded = ShardedNgrams(
                ngrams[(ngrams[:, 1:-1] != END).all(axis=1)] if n > 2 else ngrams,
                shards,
            )
            blocks.append(sharded.blocks(sharded.sums()))
        return pa.concat_batches(blocks)

    def aggregate_shard(n: int, shard: int, batches: Batches) -> Batches:
        buffer, num_unmerged = [], 0
        for batch in batches:
            buffer.append(unpack_varints(batch["block"], n + 1)[0])
            num_unmerged += len(buffer[-1])
            if num_unmerged > _TOKENS_PER_SHARD:
                buffer = [np.column_stack(_merge_counts(buffer))]
                num_unmerged = 0
        ngrams, counts = _merge_counts(buffer)
        histogram = np.bincount(
            np.minimum(counts, max_discounted + 2).view(np.int64),
            minlength=max_discounted + 3,
        )
        stats = {
            "size": [len(counts)],
            "uses": [int(counts.sum())],
            "spectrum": [histogram],
        }
        yield pa.record_batch(encode_shard(shard, ngrams, counts[:, None]) | stats)

    blocks = map_texts(texts, count_chunk, BLOCK_SCHEMA, _CHUNK_BYTES)
    return map_shards(
        [blocks],
        aggregate_shard,
        f"{_TABLE}, size long, uses long, spectrum array<long>",
    )


def _merge_counts(partial_counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.vstack(partial_counts)
    distinct = ShardedNgrams(rows[:, :-1], shards=1)
    return distinct.ngrams, np.bincount(distinct.places, rows[:, -1]).astype(np.uint64)


def _add_backoff_weights(
    tables: Mapping[int, DataFrame], n: int, shards: int, discounts: Discounts
) -> DataFrame:
    """Add totals and backoff weights to the order-``n`` table. Needs counts for ``n + 1`` and weights for ``n - 1``."""

    def extract_lower_order_ngrams(chunk: pa.RecordBatch) -> ArraysByOrder:
        ngrams, _ = decode_shard(chunk)
        return (
            {n: ngrams[:, 1:], n - 1: ngrams[:, 1:-1]} if n > 1 else {n: ngrams[:, 1:]}
        )

    def sum_by_context(chunk: pa.RecordBatch, entries: ArraysByOrder) -> pa.RecordBatch:
        """Sum the backoff mass and the lower-order probability over each context's observed continuations."""
        ngrams, counts = decode_shard(chunk)
        totals = entries[n - 1][:, TOTAL] if n > 1 else discounts.unigram_total
        backoff_mass = counts[:, COUNT] - discounts.applied(n + 1, counts[:, COUNT])
        contexts = ShardedNgrams(ngrams[:, :-1], shards)
        sums = contexts.sums(backoff_mass), contexts.sums(
            discounts.applied(n, entries[n][:, COUNT]) / totals
        )
        return contexts.blocks(*sums, chunk=chunk["chunk"][0].as_py())

    def compute_weights(_: int, shard: int, batches: Batches) -> Batches:
        first_batch = next(batches)
        ngrams, counts = decode_shard(first_batch[:1])
        index, (backoff_mass, seen_prob) = KeyIndex(hash_ngrams(ngrams)), np.zeros(
            (2, len(ngrams))
        )
        for batch in chain([first_batch[1:]], batches):
            rows, _ = unpack_varints(batch["block"], n + 2)
            context_indices = index.find(hash_ngrams(rows[:, :n]))
            np.add.at(backoff_mass, context_indices, rows[:, n].view(np.float64))
            np.add.at(seen_prob, context_indices, rows[:, n + 1].view(np.float64))
        totals, backoff_mass = _reserve_backoff_mass(counts[:, COUNT], backoff_mass)
        weights = np.where(
            seen_prob > 0,
            backoff_mass / totals / np.maximum(1 - seen_prob, np.finfo(float).eps),
            1,
        )
        entries = np.column_stack(
            [counts[:, COUNT], totals, np.log10(weights).view(np.uint64)]
        )
        yield pa.record_batch(encode_shard(shard, ngrams, entries))

    higher_order = tables[n + 1].withColumn("chunk", col("shard").cast("long"))
    lower_order, widths = (
        (tables[n].union(tables[n - 1]), {n: 1, n - 1: 3})
        if n > 1
        else (tables[n], {n: 1})
    )
    sums = join_entries(
        higher_order,
        extract_lower_order_ngrams,
        lower_order,
        widths,
        shards,
        sum_by_context,
        BLOCK_SCHEMA,
    )
    return map_shards([sums, as_leading_chunk(tables[n])], compute_weights, _TABLE)
