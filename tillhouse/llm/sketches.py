"""Word shingling, bottom-k sketches and near-duplicate matching over a bounded number of shingle sets."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.text import hash_words

_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityRule:
    """Near-duplicate criteria: two texts match if the Jaccard similarity of their shingle sets reaches ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter text is a
    single shingle. Shingles are compared by 64-bit hash, and a sketch holds the ``sketch_size`` smallest hashes.
    ``miss_chance`` bounds the false negative probability of the sketch filter for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or not 1 <= self.sketch_size <= 512
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a sketch must have 1 to 512 values."
            )

    @cached_property
    def tolerances(self) -> np.ndarray:
        """The maximum number of unshared values allowed in a sample of a pair's union, indexed by sample size."""

        def max_mismatches(size: int) -> int:
            binomial_pmf = [
                math.comb(size, n)
                * self.threshold**n
                * (1 - self.threshold) ** (size - n)
                for n in range(size)
            ]
            return size - int(
                np.searchsorted(np.cumsum(binomial_pmf), self.miss_chance, "right")
            )

        return np.array(
            [max_mismatches(size) for size in range(2 * self.sketch_size + 1)]
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached_by(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic to avoid rounding."""
        return intersection * self._ratio.denominator >= union * self._ratio.numerator


def shingle_sets(column: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    word_hashes, word_counts = hash_words(column)
    # Zero padding completes the single shingle of a short text and stops it from reading into the next text.
    padded_offsets = counts_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    shingle_counts = np.where(
        word_counts >= shingle_size, word_counts - shingle_size + 1, word_counts > 0
    )
    starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    offsets = counts_to_offsets(shingle_counts)

    hashes = np.zeros(len(starts), np.uint64)
    for position in range(shingle_size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[position:][starts]
    values = mix64(hashes).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    distinct_indices = run_offsets(counts_to_group_ids(shingle_counts), values)[:-1]
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def merge_similar_sets(
    values: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray, rule: SimilarityRule
) -> np.ndarray:
    """Merge groups that contain matching sets and return the root group id of each original group.

    The sets are concatenated in ``values``. Candidate pairs are verified in descending order of estimated similarity,
    skipping pairs whose groups are already merged.
    """
    roots = np.arange(group_ids.max() + 1)
    pairs = _find_candidate_pairs(values, sizes, group_ids, rule)
    if not pairs.size:
        return roots
    rows, columns, num_columns = _shared_values(values, sizes)
    bitmaps = np.zeros((len(sizes), num_columns // 64 + 1), np.int64)
    np.add.at(
        bitmaps.ravel(), rows * bitmaps.shape[1] + columns // 64, 1 << columns % 64
    )

    batch_size = _CELLS_PER_BATCH // bitmaps.shape[1] + 1
    for start in range(0, pairs.shape[1], batch_size):
        batch = pairs[:, start : start + batch_size]
        left, right = batch[:, np.not_equal(*roots[group_ids[batch]])]
        intersection = np.bitwise_count(
            (bitmaps[left] & bitmaps[right]).view(np.uint64)
        ).sum(axis=1, dtype=np.int64)
        is_match = rule.reached_by(
            intersection, sizes[left] + sizes[right] - intersection
        )
        roots = _merge_groups(
            roots, group_ids[left[is_match]], group_ids[right[is_match]]
        )
    return roots


def _find_candidate_pairs(
    values: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray, rule: SimilarityRule
) -> np.ndarray:
    """Return the cross-group pairs that pass the sketch filter, in descending order of estimated similarity.

    Up to the lower of their cutoffs, two sketches contain every value of both sets, so together they form a sketch of
    the union. Their common values are the part of that sketch that lies in the intersection.
    """
    offsets = counts_to_offsets(sizes)
    sketch_sizes = np.minimum(sizes, rule.sketch_size)
    overlaps = _count_overlaps(
        values[concat_ranges(offsets[:-1], sketch_sizes)], sketch_sizes
    )
    pairs = left, right = np.nonzero(
        np.triu(overlaps * (group_ids[:, None] != group_ids))
    )

    cutoffs = np.where(
        sizes > sketch_sizes,
        values[offsets[:-1] + sketch_sizes - 1],
        np.iinfo(np.int64).max,
    )
    sketches = (
        values[start : start + count] for start, count in zip(offsets, sketch_sizes)
    )
    cutoff_ranks = np.array(
        [sketch.searchsorted(cutoffs, "right") for sketch in sketches]
    )
    intersection = overlaps[pairs]
    union = cutoff_ranks[left, right] + cutoff_ranks[right, left] - overlaps[pairs]
    candidates = np.flatnonzero(union - intersection <= rule.tolerances[union])
    return np.array(pairs)[
        :, candidates[np.argsort(-(intersection / union)[candidates])]
    ]


def _count_overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the set-by-value incidence matrix by its transpose."""
    rows, columns, num_columns = _shared_values(values, sizes)
    overlaps = np.zeros((len(sizes), len(sizes)), np.float32)
    batch_size = _CELLS_PER_BATCH // len(sizes) + 1
    for start in range(0, num_columns, batch_size):
        incidence = np.zeros(
            (len(sizes), min(batch_size, num_columns - start)), np.float32
        )
        in_batch = columns // batch_size == start // batch_size
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps.astype(np.int64)


def _shared_values(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the set index and dense value id for each occurrence of a shared value, plus the number of such values."""
    _, codes = factorize(values)
    is_shared = np.bincount(codes) > 1
    occurrence_mask = is_shared[codes]
    return (
        counts_to_group_ids(sizes)[occurrence_mask],
        (np.cumsum(is_shared) - 1)[codes[occurrence_mask]],
        int(is_shared.sum()),
    )


def _merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
