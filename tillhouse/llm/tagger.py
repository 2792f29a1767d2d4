"""Word tagging with a conditional random field (CRF) over affix, character n-gram and lexicon features."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyIndex,
    factorize,
    hash_spans,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.crf import NUM_FEATURES, Chain, Crf
from tillhouse.llm.text import LETTER, MARK, Spans, Texts, character_kinds, lower_case

_MAX_NGRAM_LENGTH = 3
# Shorter affixes are already covered by the n-grams, which include word boundaries.
_AFFIX_LENGTHS = (3, 4)
_MIN_LEXICON_COUNT = 3
_LEXICON_CONFIDENCE_LEVELS = 5

_WINDOWS_PER_STEP = 256
_MEAN_WINDOW_RADIUS = 12


@dataclass(frozen=True)
class Words:
    """The lowercased words in a batch of texts. A word is a run of letters and their combining marks."""

    texts: Texts
    spans: Spans
    hashes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Split an Arrow text column into words."""
        raw = Texts.as_characters(column)
        texts = Texts(lower_case().take(raw.units), raw.offsets)
        char_classes = character_kinds().take(raw.units)
        runs = texts.runs(char_classes >= MARK)
        has_letter = char_classes[runs.starts] == LETTER
        for run in np.flatnonzero(~has_letter):
            has_letter[run] = LETTER in char_classes[runs.starts[run] : runs.ends[run]]
        spans = texts.spans(runs.starts[has_letter], runs.ends[has_letter])
        return cls(texts, spans, hash_spans(texts.units, spans.starts, spans.ends))

    def stretches(self, labels: np.ndarray) -> tuple[np.ndarray, Spans]:
        """Return the first word index and text-relative span of each run of words with the same label."""
        text_ids = self.spans.owners
        run_bounds = run_offsets(text_ids, labels)
        first_words = run_bounds[:-1]
        last_words = run_bounds[1:] - 1
        text_starts = self.texts.offsets[text_ids[first_words]]
        offsets = np.searchsorted(first_words, self.spans.offsets)
        return first_words, Spans(
            self.spans.starts[first_words] - text_starts,
            self.spans.ends[last_words] - text_starts,
            offsets,
        )


@dataclass(frozen=True)
class Lexicon:
    """A lookup from frequent training words to their most common label and confidence, packed as a positive integer."""

    words: KeyIndex
    entries: np.ndarray

    @classmethod
    def count(cls, hashes: np.ndarray, labels: np.ndarray, num_labels: int) -> Self:
        """Build a lexicon from word hashes and their labels."""
        first_indices, codes = factorize(hashes)
        counts = np.bincount(
            codes * num_labels + labels, minlength=len(first_indices) * num_labels
        ).reshape(-1, num_labels)
        is_frequent = counts.sum(axis=1) >= _MIN_LEXICON_COUNT
        confidence_levels = (
            _LEXICON_CONFIDENCE_LEVELS * counts.max(axis=1) // counts.sum(axis=1)
        )
        entries = 1 + counts.argmax(axis=1) + num_labels * confidence_levels
        return cls(
            KeyIndex(hashes[first_indices][is_frequent]),
            np.append(entries[is_frequent], 0).astype(np.uint64),
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 for words not in the lexicon."""
        return self.entries[self.words.find(hashes)]


@dataclass(frozen=True)
class WordTagger:
    """A fitted tagger. It uses 1 MB per label, plus a lexicon bounded by the size of the training sample."""

    lexicon: Lexicon
    crf: Crf

    @classmethod
    def fit(cls, words: Words, labels: np.ndarray, num_labels: int, steps: int) -> Self:
        """Fit the tagger on word-level labels.

        Each minibatch concatenates context windows around randomly sampled words, with the same number per label. This
        oversamples rare labels and produces label transitions even if every training text has a single label.
        """
        lexicon = Lexicon.count(words.hashes, labels, num_labels)
        minibatches = (
            (
                _build_chain(words, word_indices, np.array([0]), lexicon),
                labels[word_indices],
            )
            for word_indices in _sample_windows(words, labels, steps)
        )
        return cls(lexicon, Crf.fit(minibatches, num_labels))

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each word (columns), given its full text."""
        sequence_starts = words.spans.offsets[:-1][words.spans.counts > 0]
        return self.crf.marginals(
            _build_chain(
                words, np.arange(len(words.hashes)), sequence_starts, self.lexicon
            )
        )


def _sample_windows(
    words: Words, labels: np.ndarray, steps: int
) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    text_ids = words.spans.owners
    offsets = words.spans.offsets
    indices_by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for _ in range(steps if indices_by_label else 0):
        sampled = [
            rng.choice(indices, _WINDOWS_PER_STEP // len(indices_by_label) + 1)
            for indices in indices_by_label
        ]
        centres = rng.permutation(np.concatenate(sampled))
        left_radii, right_radii = rng.geometric(
            1 / _MEAN_WINDOW_RADIUS, (2, len(centres))
        )
        starts = np.maximum(centres - left_radii + 1, offsets[text_ids[centres]])
        yield concat_ranges(
            starts,
            np.minimum(centres + right_radii, offsets[text_ids[centres] + 1]) - starts,
        )


def _build_chain(
    words: Words,
    word_indices: np.ndarray,
    sequence_starts: np.ndarray,
    lexicon: Lexicon,
) -> Chain:
    """Build the CRF input for the selected words, computing hashed features once per distinct word."""
    first_indices, codes = factorize(words.hashes[word_indices])
    distinct_indices = word_indices[first_indices]
    hashes = words.hashes[distinct_indices]
    starts = words.spans.starts[distinct_indices]
    lengths = words.spans.ends[distinct_indices] - starts

    # Concatenate the distinct words with enough zero padding that no n-gram spans two words.
    padding = _MAX_NGRAM_LENGTH - 1
    ends = counts_to_offsets(lengths + padding)[1:]
    padded_chars = np.zeros((lengths + padding).sum() + padding, np.uint32)
    padded_chars[concat_ranges(ends - lengths, lengths)] = words.texts.units[
        concat_ranges(starts, lengths)
    ]

    ngrams = [padded_chars[padding:].astype(np.uint64)]
    for lag in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(
            ngrams[-1] * GOLDEN_RATIO_64
            + padded_chars[padding - lag : len(padded_chars) - lag]
        )
    word_features = [hashes, lexicon.look_up(hashes)]
    for affix_length in _AFFIX_LENGTHS:
        remaining = np.maximum(lengths - affix_length, 0)
        word_features.append(hash_spans(padded_chars, ends - lengths, ends - remaining))
        word_features.append(hash_spans(padded_chars, ends - lengths + remaining, ends))

    shift = 65 - NUM_FEATURES.bit_length()
    features = [
        (values + (template_id << 32)) * GOLDEN_RATIO_64 >> shift
        for template_id, values in enumerate(ngrams + word_features, 1)
    ]
    feature_word_ids = [counts_to_group_ids(lengths + padding)] * len(ngrams) + [
        np.arange(len(distinct_indices))
    ] * len(word_features)
    is_sequence_start = np.zeros(len(word_indices), bool)
    is_sequence_start[sequence_starts] = True
    return Chain(
        codes,
        is_sequence_start,
        np.concatenate(features).view(np.int64),
        np.concatenate(feature_word_ids),
    )
