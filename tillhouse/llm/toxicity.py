"""Detect toxic spans with a conditional random field (CRF) and score documents from its marginals."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    hash_combine,
    factorize,
    hash_spans,
    list_array,
    counts_to_offsets,
    struct_array,
    sum_groups,
)
from tillhouse.llm.sampling import binary_examples, collect_training_sample
from tillhouse.llm.tagger import Words, WordTagger
from tillhouse.llm.tasks import byte_slices, with_text_results

_RESULT_SCHEMA = "score double, spans array<struct<start long, end long, score double>>"

# A word and its inflections are labelled toxic if the word, or a prefix of one of these lengths, meets the limits below.
_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum number of toxic texts that contain the stem.
_MIN_TEXTS = 2
# Minimum ratio of the stem's frequency in toxic texts to its frequency in other texts.
_MIN_RATE_RATIO = 10
# Maximum number of stems expected to show as strong an association by chance. The most strongly associated word in
# each toxic text is exempt from this limit, since something in the text must account for its label.
_MAX_EXPECTED_FALSE_POSITIVES = 0.05

_TOP_K_WORDS = 4
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class ToxicityTagger:
    """A linear-chain CRF over words, with calibration weights that aggregate its marginals into a text-level score."""

    tagger: WordTagger | None
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text: str = "text",
        label: str = "label",
        sample_bytes: int = 8 << 20,
        steps: int = 150,
    ) -> Self:
        """Fit on a sample of up to about ``sample_bytes``, balanced between label 1 (toxic) and all other labels.

        Token labels are first derived from the text labels. In a toxic text, words significantly associated with
        toxic texts are labelled toxic, falling back to the most strongly associated word. All other tokens are
        non-toxic. Null labels are ignored. If no toxic word is found, e.g. with only one class, every text scores 0.
        """
        texts, labels = collect_training_sample(
            binary_examples(examples, text, label), sample_bytes, balanced=True
        )
        tagger = _fit_tagger(Words.of(texts), labels.astype(bool), steps)
        if tagger is None:
            return cls(None, np.zeros(_TOP_K_WORDS + 2))
        word_batches = (Words.of(texts[row_slice]) for row_slice in byte_slices(texts))
        features = np.vstack(
            [
                _build_text_features(words, tagger.marginals(words)[1])
                for words in word_batches
            ]
        )
        return cls(tagger, _fit_logistic_regression(features, labels))

    def tag(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Tag every word using forward-backward and add ``spans`` and ``score`` columns, without a shuffle.

        ``spans`` lists the runs of words with a toxic marginal of at least 0.5, with their offsets and maximum
        marginal. ``score`` is the probability that the text is toxic, given its length and its top word marginals.
        A text that is null or has no words scores 0.
        """
        model = documents.sparkSession.sparkContext.broadcast(self)
        return with_text_results(
            documents, lambda texts: model.value._tag(texts), _RESULT_SCHEMA, text
        )

    def _tag(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        marginals = (
            self.tagger.marginals(words)[1].astype(np.float64)
            if self.tagger
            else np.zeros(len(words.hashes))
        )
        scores = _sigmoid(_build_text_features(words, marginals) @ self.calibration)
        scores[(words.spans.counts == 0) | (self.tagger is None)] = 0

        first_words, runs = words.stretches(marginals >= 0.5)
        run_scores = np.maximum.reduceat(marginals, first_words)
        is_toxic = run_scores >= 0.5
        spans = struct_array(
            {
                "start": runs.starts[is_toxic],
                "end": runs.ends[is_toxic],
                "score": run_scores[is_toxic],
            }
        )
        return struct_array(
            {
                "score": scores,
                "spans": list_array(
                    counts_to_offsets(sum_groups(is_toxic, runs.offsets)), spans
                ),
            }
        )


def _fit_tagger(words: Words, is_toxic: np.ndarray, steps: int) -> WordTagger | None:
    labels = _label_tokens(words, is_toxic)
    return (
        WordTagger.fit(words, labels.astype(np.int64), 2, steps)
        if labels.any()
        else None
    )


def _label_tokens(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Derive weak token labels: true where a word associated with toxicity occurs in a toxic text."""
    text_ids, (first_indices, word_ids) = words.spans.owners, factorize(words.hashes)
    is_novel_text = _is_novel(words)
    toxic_word_count = words.spans.counts[is_novel_text & is_toxic].sum()
    total_word_count = words.spans.counts[is_novel_text].sum()
    e_values = np.full(len(first_indices), np.inf)
    if 0 < toxic_word_count < total_word_count:
        starts = words.spans.starts[first_indices]
        ends = words.spans.ends[first_indices]
        in_novel_text = is_novel_text[text_ids]
        pair_text_ids, pair_word_ids = _distinct_pairs(
            text_ids[in_novel_text], word_ids[in_novel_text]
        )
        class_masks = is_toxic[pair_text_ids], ~is_toxic[pair_text_ids]
        for stem_ends in (
            ends,
            *(np.minimum(starts + length, ends) for length in _STEM_LENGTHS),
        ):
            _, stem_ids = factorize(hash_spans(words.texts.units, starts, stem_ends))
            toxic_counts, clean_counts = (
                np.bincount(stem_ids[pair_word_ids[mask]], minlength=len(stem_ids))
                for mask in class_masks
            )
            toxic_doc_freq = np.bincount(
                _distinct_pairs(
                    pair_text_ids[class_masks[0]],
                    stem_ids[pair_word_ids[class_masks[0]]],
                )[1],
                minlength=len(stem_ids),
            )
            stem_e_values = _expected_false_positives(
                toxic_counts, clean_counts, toxic_word_count / total_word_count
            )
            e_values = np.minimum(
                e_values,
                np.where(toxic_doc_freq >= _MIN_TEXTS, stem_e_values, np.inf)[stem_ids],
            )

    min_e_values = np.full(len(is_toxic), np.inf)
    np.minimum.at(min_e_values, text_ids, e_values[word_ids])
    is_most_significant = (is_toxic & np.isfinite(min_e_values))[text_ids] & (
        e_values[word_ids] == min_e_values[text_ids]
    )
    is_toxic_word = e_values <= _MAX_EXPECTED_FALSE_POSITIVES
    is_toxic_word[word_ids[is_most_significant]] = True
    return is_toxic_word[word_ids] & is_toxic[text_ids]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique_counts(left << 32 | right).values, 1 << 32)


def _is_novel(words: Words) -> np.ndarray:
    """Check whether at least half of each text's word trigrams are first occurrences.

    Without this filter, near-duplicates of one toxic text would make all of its words look toxic.
    """
    trigrams = hash_combine(
        words.hashes, np.roll(words.hashes, 1), np.roll(words.hashes, 2)
    )
    first_indices = np.sort(np.unique(trigrams, return_index=True)[1])
    return (
        2 * np.diff(np.searchsorted(first_indices, words.spans.offsets))
        >= words.spans.counts
    )


def _expected_false_positives(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Return each stem's E-value: the number of stems expected to show as strong an association by chance.

    Stems below the minimum rate ratio get infinity. Counts include each word once per text, and ``toxic_fraction`` is
    the fraction of all words that are in toxic texts.
    """
    total_counts = toxic_counts + clean_counts
    log_factorials = np.cumulative_sum(
        np.log(np.arange(1, total_counts.max() + 1)), include_initial=True
    )
    log_binomial_coeffs = (
        log_factorials[total_counts]
        - log_factorials[toxic_counts]
        - log_factorials[clean_counts]
    )
    # Far out in the tail, the binomial PMF approximates the upper-tail probability.
    p_values = np.exp(
        log_binomial_coeffs
        + toxic_counts * np.log(toxic_fraction)
        + clean_counts * np.log1p(-toxic_fraction)
    )
    num_comparisons = len(total_counts) - np.searchsorted(
        np.sort(total_counts), total_counts
    )
    meets_rate_ratio = (
        toxic_counts / toxic_fraction
        >= _MIN_RATE_RATIO * clean_counts / (1 - toxic_fraction)
    )
    return np.where(meets_rate_ratio, p_values * num_comparisons, np.inf)


def _build_text_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build one feature row per text: its top-k marginals, log word count and an intercept term."""
    top_marginals = np.zeros((len(words.texts), _TOP_K_WORDS))
    candidates = np.flatnonzero(marginals > 0.01)
    text_ids = np.searchsorted(words.spans.offsets, candidates, "right") - 1
    ranked = candidates[np.lexsort((-marginals[candidates], text_ids))]
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    in_top_k = ranks < _TOP_K_WORDS
    top_marginals[text_ids[in_top_k], ranks[in_top_k]] = marginals[ranked[in_top_k]]
    return np.column_stack(
        [top_marginals, np.log1p(words.spans.counts), np.ones(len(top_marginals))]
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Estimate the MAP weights under a standard normal prior using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predictions = _sigmoid(features @ weights)
        hessian = (features.T * (predictions * (1 - predictions))) @ features + np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - predictions) - weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
