"""Passage deduplication within and across documents, by hashing sliding windows of sentences."""

from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit

from tillhouse.functions.columns import quoted, unique_column_name
from tillhouse.llm.arrays import (
    KeyIndex,
    hash_combine,
    factorize,
    hash_spans,
    list_array,
    flatten_lists,
    counts_to_group_ids,
    concat_ranges,
    run_offsets,
    struct_array,
    sum_groups,
)
from tillhouse.llm.tasks import map_texts, text_column, with_text_results
from tillhouse.llm.text import (
    SPACE,
    SYMBOL,
    Spans,
    Texts,
    character_kinds,
    lower_case,
    to_strings,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.scratch import pin, run_and_checkpoint

_RESULT_SCHEMA = (
    "n_sentences long, n_removed long, removed array<struct<start long, end long>>"
)
_MAX_KEY = (1 << 63) - 1

_PLAIN, _CLOSER, _STOP, _FULL_STOP, _BLANK, _LINE_END = range(6)
# A terminator (_STOP) ends a sentence if followed by whitespace, optionally after closing quotes, brackets, markup or
# other symbols (_CLOSER). A full-width terminator (_FULL_STOP) always ends a sentence.
_SENTENCE_TERMINATORS = {_LINE_END: "\n\r", _STOP: ".!?…؟।", _FULL_STOP: "。！？"}
# Long sentences are split after each word that is the longest within this many words on either side.
_REACH = 3


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that define the sentence spans to compare. Lengths exclude whitespace.

    A span is ``sentences`` consecutive sentences. It is extended until it reaches ``min_chars``, because shorter spans
    repeat by chance, and it ends early once it reaches ``long_chars``.

    Sentences longer than ``run_on_words``, as in transcripts and tables, are split into chunks of about six words.
    Chunk boundaries depend only on nearby words, so a passage is split the same way wherever it appears.
    """

    sentences: int = 3
    min_chars: int = 80
    long_chars: int = 160
    run_on_words: int = 50

    def __post_init__(self):
        if min(self.sentences, self.min_chars, self.long_chars, self.run_on_words) < 1:
            raise ValueError(
                "A span needs at least one sentence, one word and one character."
            )


def remove_repeated_spans(
    documents: DataFrame,
    rule: SpanRule = SpanRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sentence in a span that also occurs earlier in the text or in a document with a smaller integer ID.

    A sentence ends at a line break, or at a word whose trailing punctuation contains a terminator. Span comparison
    ignores case and whitespace. The text column is replaced by the deduplicated text, which may be empty.
    ``n_sentences`` and ``n_removed`` count sentences, and ``removed`` lists the removed ranges as offsets into the
    original text.

    Null texts stay null. Rows that share an ID are versions of one document and are not deduplicated against each
    other, so duplicate rows get identical results. Null IDs sort last.

    Spans are pre-aggregated to their minimum ID before the shuffle, hot spans are salted when joined back to that ID,
    and texts are shuffled at most once.
    """
    rank, version, dup_spans = (
        unique_column_name(documents, name) for name in ("_rank", "_version", "_lost")
    )
    ranked = documents.withColumns(
        {rank: _rank(id_col), version: F.hash(text_column(text_col))}
    )
    df = ranked.select(rank, version, text_column(text_col)).toDF(
        "rank", "version", "text"
    )
    duplicates = run_and_checkpoint(
        df.sparkSession, lambda: _find_duplicate_spans(df, rule)
    ).toDF(rank, version, dup_spans)
    joined = join_dimension(ranked, duplicates, [rank, version], "left")

    def deduplicate(texts: pa.Array, seen_hashes: pa.ListArray) -> pa.StructArray:
        return _remove_spans(texts, seen_hashes, rule, text_col)

    result = with_text_results(
        joined,
        deduplicate,
        f"{quoted(text_col)} string, {_RESULT_SCHEMA}",
        text_col,
        col(dup_spans),
    )
    return result.drop(rank, version, dup_spans)


def _rank(id_col: str) -> Column:
    return coalesce(col(quoted(id_col)).cast("long"), lit(_MAX_KEY))


def _find_duplicate_spans(df: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each document's span hashes that also occur at a smaller rank. Documents with none are omitted."""

    def hash_distinct_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        sentences = _Sentences.of(batch["text"], rule)
        span_starts, _, hashes = sentences.hashed_spans(rule)
        row_ids = sentences.places.owners[span_starts]
        unique, _ = factorize(hash_combine(hashes, row_ids))
        by_text = list_array(
            np.searchsorted(row_ids[unique], np.arange(len(batch) + 1)),
            hashes[unique].view(np.int64),
        )
        return batch.drop_columns("text").append_column("spans", by_text)

    hashed = pin(
        map_texts(df, hash_distinct_spans, "rank long, version int, spans array<long>")
    )
    spans = hashed.select("rank", "version", explode("spans").alias("span"))
    rank_bounds = spans.groupBy("span").agg(
        F.min("rank").alias("earliest"), F.max("rank").alias("latest")
    )
    repeated = pin(rank_bounds.filter("earliest < latest").drop("latest"))
    duplicates = join_dimension(spans, repeated, ["span"]).filter("rank > earliest")
    return duplicates.groupBy("rank", "version").agg(collect_set("span"))


@cache
def _build_punctuation_table() -> np.ndarray:
    char_classes = np.full(len(character_kinds()), _PLAIN, np.uint8)
    (
        char_classes[character_kinds() == SPACE],
        char_classes[character_kinds() == SYMBOL],
    ) = (_BLANK, _CLOSER)
    for char_class, characters in _SENTENCE_TERMINATORS.items():
        char_classes[list(map(ord, characters))] = char_class
    return char_classes


@dataclass(frozen=True)
class _Sentences:
    """The positions, hashes and cumulative lengths of the sentences in a batch."""

    texts: Texts
    places: Spans
    hashes: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, rule: SpanRule) -> Self:
        texts = Texts.as_characters(column)
        char_classes = _build_punctuation_table().take(texts.units)
        symbols = texts.runs((char_classes == _STOP) | (char_classes == _CLOSER))
        terminator_ends = symbols.ends[
            np.searchsorted(
                symbols.ends, np.flatnonzero(char_classes == _STOP), "right"
            )
        ]
        is_sentence_end = (char_classes == _LINE_END) | (char_classes == _FULL_STOP)
        is_sentence_end[terminator_ends[char_classes[terminator_ends] == _BLANK]] = True

        non_space = np.flatnonzero(char_classes < _BLANK)
        bounds = np.append(
            0, np.searchsorted(non_space, np.flatnonzero(is_sentence_end), "right")
        )
        offsets = _split_long_sentences(bounds, non_space, rule.run_on_words)
        hashes = hash_spans(
            lower_case().take(texts.units[non_space]), offsets[:-1], offsets[1:]
        )
        return cls(
            texts,
            texts.spans(non_space[offsets[:-1]], non_space[offsets[1:] - 1] + 1),
            hashes,
            offsets,
        )

    def hashed_spans(self, rule: SpanRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start sentence, exclusive end and hash of the spans that start or end at each sentence.

        Forward and backward spans mostly coincide. Using both covers a repeated passage from first sentence to last.
        """
        offsets = self.totals
        row_ids = self.places.owners
        indices = np.arange(len(self.hashes))
        lengths = rule.min_chars, rule.long_chars
        min_bound, long_bound = (
            np.searchsorted(offsets, offsets[:-1] + length) for length in lengths
        )
        ends = np.minimum(np.maximum(indices + rule.sentences, min_bound), long_bound)
        min_bound, long_bound = (
            np.searchsorted(offsets, offsets[1:] - length, "right") - 1
            for length in lengths
        )
        starts = np.maximum(
            np.minimum(indices + 1 - rule.sentences, min_bound), long_bound
        )

        forward = ends <= self.places.offsets[row_ids + 1]
        backward = starts >= self.places.offsets[row_ids]
        packed_spans = np.concatenate(
            [(indices << 32 | ends)[forward], (starts << 32 | indices + 1)[backward]]
        )
        starts, ends = np.divmod(np.unique_counts(packed_spans).values, 1 << 32)
        return starts, ends, hash_spans(self.hashes, starts, ends)

    def cuts(self, is_removed: np.ndarray) -> Spans:
        """Return the character ranges to delete. Each includes whitespace on one side, chosen to keep a line break."""
        spans = self.places
        row_ids = self.places.owners
        bounds = self.texts.offsets
        runs = run_offsets(row_ids, is_removed)
        run_starts = runs[:-1][is_removed[runs[:-1]]]
        run_ends = runs[1:][is_removed[runs[:-1]]]
        starts = spans.starts[run_starts]
        ends = spans.ends[run_ends - 1]
        row_ids = row_ids[run_starts]
        prev_ends = np.maximum(np.append(0, spans.ends)[run_starts], bounds[row_ids])
        next_starts = np.minimum(
            np.append(spans.starts, bounds[-1])[run_ends], bounds[row_ids + 1] - 1
        )

        newlines = np.flatnonzero(self.texts.units == ord("\n"))
        starts_line = np.searchsorted(newlines, prev_ends) < np.searchsorted(
            newlines, starts
        )
        ends_line = np.searchsorted(newlines, ends) < np.searchsorted(
            newlines, next_starts
        )
        starts_text = run_starts == spans.offsets[row_ids]
        ends_text = run_ends == spans.offsets[row_ids + 1]
        extend_left = ~starts_text & (ends_text | (ends_line & ~starts_line))
        return self.texts.spans(
            np.where(extend_left, prev_ends, starts),
            np.where(extend_left, ends, next_starts),
        )


def _split_long_sentences(
    bounds: np.ndarray, non_space: np.ndarray, max_words: int
) -> np.ndarray:
    """Return distinct sentence boundaries as offsets into ``non_space``, adding split points inside long sentences."""
    is_word_boundary = np.ones(len(non_space) + 1, bool)
    is_word_boundary[1:-1] = np.diff(non_space) > 1
    is_word_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_word_boundary)
    first_words = np.searchsorted(word_bounds, bounds)
    word_counts = np.diff(first_words)
    long_sentences = np.flatnonzero(word_counts > max_words)
    words = concat_ranges(first_words[long_sentences], word_counts[long_sentences])

    # Zero-pad between sentences so that the sliding window never includes words from an adjacent sentence.
    positions = np.arange(len(words)) + _REACH * counts_to_group_ids(
        word_counts[long_sentences]
    )
    padded = np.zeros(positions.max(initial=0) + 2 * _REACH + 1, np.int64)
    padded[positions + _REACH] = lengths = word_bounds[words + 1] - word_bounds[words]
    is_longest = (
        lengths == sliding_window_view(padded, 2 * _REACH + 1).max(axis=1)[positions]
    )
    return np.union1d(bounds, word_bounds[words[is_longest] + 1])


def _remove_spans(
    column: pa.Array, seen_hashes: pa.ListArray, rule: SpanRule, text_col: str
) -> pa.StructArray:
    sentences = _Sentences.of(column, rule)
    span_starts, span_ends, hashes = sentences.hashed_spans(rule)
    span_keys = hash_combine(hashes, sentences.places.owners[span_starts])
    seen_values, seen_counts = flatten_lists(seen_hashes)
    is_duplicate = np.ones(len(span_keys), bool)
    is_duplicate[factorize(span_keys)[0]] = False
    is_duplicate |= (
        KeyIndex(hash_combine(seen_values, counts_to_group_ids(seen_counts))).find(
            span_keys
        )
        >= 0
    )

    opened, closed = (
        np.bincount(pos[is_duplicate], minlength=len(sentences.totals))
        for pos in (span_starts, span_ends)
    )
    is_removed = np.cumsum(opened - closed)[:-1] > 0
    deletions = sentences.cuts(is_removed)
    starts, ends = (
        pos - sentences.texts.offsets[deletions.owners]
        for pos in (deletions.starts, deletions.ends)
    )

    changed_rows = np.flatnonzero(deletions.counts)
    cleaned_texts = []
    for row, original in zip(changed_rows, to_strings(column.take(changed_rows))):
        idx = slice(deletions.offsets[row], deletions.offsets[row + 1])
        cleaned_texts.append(
            "".join(
                original[start:end]
                for start, end in zip([0, *ends[idx]], [*starts[idx], None])
            )
        )
    take_indices = np.arange(len(column))
    take_indices[changed_rows] = len(column) + np.arange(len(changed_rows))
    return struct_array(
        {
            text_col: pa.concat_arrays(
                [column, pa.array(cleaned_texts, column.type)]
            ).take(take_indices),
            "n_sentences": sentences.places.counts,
            "n_removed": sum_groups(is_removed, sentences.places.offsets),
            "removed": list_array(
                deletions.offsets, struct_array({"start": starts, "end": ends})
            ),
        }
    )
