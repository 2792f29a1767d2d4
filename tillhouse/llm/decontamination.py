"""Benchmark contamination detection by approximate passage matching, using q-gram filtering and alignment.

By the q-gram lemma, a passage of ``n`` characters shares at least ``n + 1 - q * (e + 1)`` q-grams with any text within
``e`` edits of it, and these hits lie on at most ``e + 1`` adjacent diagonals. Only diagonal bands that reach this
threshold are aligned, and the filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.columns import quoted, unique_column_name
from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    KeyIndex,
    hash_combine,
    eight_byte_windows,
    balanced_slices,
    factorize,
    list_array,
    counts_to_group_ids,
    concat_ranges,
    run_offsets,
    struct_array,
)
from tillhouse.llm.tasks import text_column, with_text_results
from tillhouse.llm.text import DIGIT, Texts, character_kinds, lower_case
from tillhouse.sources.scratch import pin, release_checkpoints

_MATCHES = "array<struct<item_id long, start long, end long, edits int>>"

_LONGEST_GRAM = 8
_SCREEN_BITS = 22
_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_AT_ONCE = 1 << 13
_DIAGONALS_PER_BIN = 8
# Each hit is packed into one integer that sorts by passage, then diagonal, then position within the passage.
_PLACE_BITS, _DIAGONAL_BITS = 10, 31
_LONGEST_PASSAGE = 1 << _PLACE_BITS


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. Texts are compared in lowercase, with non-alphanumeric runs collapsed to one space.

    Items are split into passages of ``passage_chars`` with 50% overlap; a shorter item is a single passage. An item
    has leaked if any passage matches with at most ``error_rate`` edits per character. Items shorter than
    ``min_chars`` are ignored, because they would match by chance.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    min_chars: int = 20

    def __post_init__(self):
        if not (
            1 <= self.min_chars <= self.passage_chars <= _LONGEST_PASSAGE
            and 0 <= self.error_rate < 0.5
        ):
            raise ValueError(
                f"Passages have 1 to {_LONGEST_PASSAGE} characters, and an error rate below one half."
            )


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``matches``, the text spans that match benchmark passages, and ``contaminated``, true if there are any.

    Each match has the item's integer key, the span offsets, and the minimum ``edits`` across its passages. Offsets can
    be off by up to the edit budget. Null or empty documents and items never match. Items are deduplicated.

    Documents are never shuffled. The benchmark is indexed and broadcast in blocks of about ``block_bytes``, each of
    which takes one pass over the documents.
    """
    items = benchmark.select(
        col(quoted(item_key)).cast("long"), text_column(item_text)
    ).toDF("key", "text")
    items = items.filter("text IS NOT NULL")
    num_blocks = (
        items.agg(zeroifnull(F.sum(octet_length("text")))).first()[0] // block_bytes + 1
    )
    matches_col = unique_column_name(documents, "_found")
    new_matches_col = unique_column_name(documents, "_more")
    df = documents.withColumn(matches_col, array().cast(_MATCHES))
    checkpoints = []
    for block in range(num_blocks):
        if block:
            df = pin(df)
            release_checkpoints(*checkpoints)
            checkpoints = [df]
        block_items = (
            items.filter(pmod(xxhash64("key", "text"), num_blocks) == block)
            .distinct()
            .toArrow()
        )
        index = _PassageIndex(
            block_items["key"].combine_chunks(),
            block_items["text"].combine_chunks(),
            rule,
        )
        df = (
            _add_matches(df, index, text, new_matches_col)
            .withColumn(matches_col, concat(matches_col, new_matches_col))
            .drop(new_matches_col)
        )
    return df.withColumns(
        {"contaminated": size(matches_col) > 0, "matches": sort_array(matches_col)}
    ).drop(matches_col)


def _add_matches(
    rows: DataFrame, index: "_PassageIndex", text: str, name: str
) -> DataFrame:
    broadcast_index = rows.sparkSession.sparkContext.broadcast(index)

    def search_batch(texts: pa.Array) -> pa.StructArray:
        return struct_array({name: broadcast_index.value.search(texts)})

    return with_text_results(rows, search_batch, f"{name} {_MATCHES}", text)


@cache
def _build_normalization_table() -> np.ndarray:
    return np.where(character_kinds() >= DIGIT, lower_case(), ord(" ")).astype(
        np.uint32
    )


class _NormalizedTexts:
    """Normalized, concatenated texts, with each character mapped to its position in the original batch."""

    def __init__(self, column: pa.Array):
        texts = Texts.as_characters(column)
        codes = _build_normalization_table().take(texts.units)
        keep_mask = codes != ord(" ")
        keep_mask[1:] |= keep_mask[:-1].copy()
        self.origins = np.flatnonzero(keep_mask)
        self.codes = codes.take(self.origins)
        self.offsets = np.searchsorted(self.origins, texts.offsets)
        self.original_offsets = texts.offsets

    def grams(self, q: int) -> np.ndarray:
        """Encode the q-gram at each position using each character's low byte. Collisions only add candidate hits."""
        return eight_byte_windows(self.codes.astype(np.uint8))[:-1] & LOW_BYTE_MASKS[q]


class _QGramIndex:
    """An inverted index of q-gram positions, covering the passages that are filtered with the same q."""

    def __init__(
        self, grams: np.ndarray, passage_ids: np.ndarray, positions: np.ndarray
    ):
        order = np.argsort(grams)
        self._offsets = run_offsets(grams[order])
        distinct_grams = grams[order[self._offsets[:-1]]]
        self._grams = KeyIndex(distinct_grams)
        self._screen = np.zeros(1 << _SCREEN_BITS, bool)
        self._screen[self._screen_slots(distinct_grams)] = True
        self._hits_at_zero = (
            (passage_ids << _DIAGONAL_BITS | _LONGEST_PASSAGE - positions)
            << _PLACE_BITS
            | positions
        )[order]

    def hits(self, grams: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
        """Yield all hits in sorted batches of bounded size, each extending ``overlap`` positions into the next."""
        positions = np.flatnonzero(self._screen.take(self._screen_slots(grams)))
        gram_ids = self._grams.find(grams[positions])
        positions = positions[gram_ids >= 0]
        gram_ids = gram_ids[gram_ids >= 0]
        starts = self._offsets[gram_ids]
        counts = self._offsets[gram_ids + 1] - starts
        for batch in balanced_slices(counts, _HITS_AT_ONCE):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + overlap),
            )
            shifts = np.repeat(positions[batch] << _PLACE_BITS, counts[batch])
            yield np.sort(
                self._hits_at_zero[concat_ranges(starts[batch], counts[batch])] + shifts
            )

    @staticmethod
    def _screen_slots(grams: np.ndarray) -> np.ndarray:
        return (grams * GOLDEN_RATIO_64 >> 64 - _SCREEN_BITS).view(np.int64)


class _PassageIndex:
    """A search index over the passages of one benchmark block, with their edit budgets and q-grams."""

    def __init__(self, keys: pa.Array, texts: pa.Array, rule: LeakRule):
        normalized = _NormalizedTexts(texts)
        item_lengths = np.maximum(np.diff(normalized.offsets) - 1, 0)
        stride = (rule.passage_chars + 1) // 2
        max_starts = np.maximum(item_lengths - rule.passage_chars, 0)
        counts = np.where(
            item_lengths >= rule.min_chars, -(-max_starts // stride) + 1, 0
        )

        self._keys = keys
        self._codes = normalized.codes
        self._items = counts_to_group_ids(counts)
        relative_starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts, stride),
            max_starts[self._items],
        )
        self._starts = normalized.offsets[self._items] + relative_starts
        self._lengths = np.minimum(item_lengths, rule.passage_chars)[self._items]
        self._budgets = (self._lengths * rule.error_rate + 1e-9).astype(np.int64)
        gram_sizes = np.minimum(self._lengths // (self._budgets + 1), _LONGEST_GRAM)
        self._fewest_hits = self._lengths + 1 - gram_sizes * (self._budgets + 1)

        self._indexes = {}
        for q in np.unique(gram_sizes):
            gram_counts = np.where(gram_sizes == q, self._lengths - q + 1, 0)
            positions = concat_ranges(self._starts, gram_counts)
            passage_ids = counts_to_group_ids(gram_counts)
            self._indexes[q] = _QGramIndex(
                normalized.grams(q)[positions],
                passage_ids,
                positions - self._starts[passage_ids],
            )

    def search(self, column: pa.Array) -> pa.ListArray:
        """Return the list of benchmark matches for each document."""
        normalized = _NormalizedTexts(column)
        matches = [np.zeros((4, 0), np.int64)]
        for q, index in self._indexes.items():
            for hits in index.hits(
                normalized.grams(q), overlap=2 * self._lengths.max()
            ):
                regions = self._dense_bands(hits, normalized)
                for start in range(0, regions.shape[1], _ALIGNMENTS_AT_ONCE):
                    matches.append(
                        self._align(
                            normalized, *regions[:, start : start + _ALIGNMENTS_AT_ONCE]
                        )
                    )
        return self._merge(normalized, *np.hstack(matches))

    def _dense_bands(
        self, hits: np.ndarray, normalized: _NormalizedTexts
    ) -> np.ndarray:
        """Return the document, passage and lowest diagonal's bin for bands with enough hits. Each hit starts a band."""
        diagonal_keys = hits >> _PLACE_BITS
        passage_ids = diagonal_keys >> _DIAGONAL_BITS
        last_idx = np.arange(len(hits)) + self._fewest_hits[passage_ids] - 1
        is_dense = (last_idx < len(hits)) & (
            diagonal_keys.take(last_idx, mode="clip") - diagonal_keys
            <= self._budgets[passage_ids]
        )
        diagonals = diagonal_keys[is_dense] % (1 << _DIAGONAL_BITS) - _LONGEST_PASSAGE
        doc_ids = (
            np.searchsorted(
                normalized.offsets,
                diagonals + hits[is_dense] % _LONGEST_PASSAGE,
                "right",
            )
            - 1
        )
        regions = np.array(
            [doc_ids, passage_ids[is_dense], diagonals // _DIAGONALS_PER_BIN]
        )
        return regions[:, factorize(hash_combine(*regions))[0]]

    def _align(
        self,
        normalized: _NormalizedTexts,
        doc_ids: np.ndarray,
        passage_ids: np.ndarray,
        bins: np.ndarray,
    ) -> np.ndarray:
        """Compute banded edit distance for all regions at once. Return document, passage, end and edits per match."""
        lengths = self._lengths[passage_ids]
        max_edits = self._budgets.max()
        band_width = _DIAGONALS_PER_BIN + 2 * max_edits
        min_diagonals = bins * _DIAGONALS_PER_BIN - max_edits
        positions = min_diagonals + np.arange(lengths.max() + band_width)[:, None]
        in_bounds = (positions >= normalized.offsets[doc_ids]) & (
            positions < normalized.offsets[doc_ids + 1] - 1
        )
        region_codes = normalized.codes.take(positions, mode="clip") * in_bounds
        passage_codes = self._codes.take(
            self._starts[passage_ids] + np.arange(lengths.max())[:, None], mode="clip"
        )

        insertion_costs = np.arange(band_width, dtype=np.int16)[:, None]
        costs, final_costs = np.zeros((2, band_width, len(passage_ids)), np.int16)
        for row, characters in enumerate(passage_codes):
            row_costs = costs + (region_codes[row : row + band_width] != characters)
            np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
            costs = (
                np.minimum.accumulate(row_costs - insertion_costs, axis=0)
                + insertion_costs
            )
            completed = np.flatnonzero(lengths == row + 1)
            final_costs[:, completed] = costs[:, completed]
        ends = np.minimum(
            min_diagonals + lengths + final_costs.argmin(axis=0),
            normalized.offsets[doc_ids + 1] - 1,
        )
        edits = final_costs.min(axis=0)
        return np.array([doc_ids, passage_ids, ends, edits])[
            :, edits <= self._budgets[passage_ids]
        ]

    def _merge(
        self,
        normalized: _NormalizedTexts,
        doc_ids: np.ndarray,
        passage_ids: np.ndarray,
        ends: np.ndarray,
        edits: np.ndarray,
    ) -> pa.ListArray:
        """Merge overlapping passage matches of the same item and map their offsets back to the original text."""
        starts = np.maximum(
            ends - self._lengths[passage_ids], normalized.offsets[doc_ids]
        )
        merged: list[list[int]] = []
        for match in sorted(
            np.array(
                [doc_ids, self._items[passage_ids], starts, ends, edits]
            ).T.tolist()
        ):
            if merged and merged[-1][:2] == match[:2] and match[2] <= merged[-1][3]:
                merged[-1][3:] = max(merged[-1][3], match[3]), min(
                    merged[-1][4], match[4]
                )
            else:
                merged.append(match)
        doc_ids, item_indices, starts, ends, edits = (
            np.array(merged, np.int64).reshape(-1, 5).T
        )
        matches = {
            "item_id": self._keys.take(item_indices),
            "start": normalized.origins[starts] - normalized.original_offsets[doc_ids],
            "end": normalized.origins[ends - 1]
            + 1
            - normalized.original_offsets[doc_ids],
            "edits": edits.astype(np.int32),
        }
        return list_array(
            np.searchsorted(doc_ids, np.arange(len(normalized.offsets))),
            struct_array(matches),
        )
