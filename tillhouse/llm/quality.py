"""Document quality scoring with a k-nearest-neighbours classifier in a latent semantic space."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import hash_combine, factorize, hash_spans, struct_array
from tillhouse.llm.sampling import binary_examples, collect_training_sample
from tillhouse.llm.tasks import byte_slices, map_texts, text_column, with_text_results
from tillhouse.llm.text import SPACE, SYMBOL, Texts, character_kinds, lower_case

# Number of hash buckets for each of a token's three feature views: spelling, shape and repetition.
_BUCKETS_PER_VIEW = (1024, 1016, 8)
_NUM_TERMS = sum(_BUCKETS_PER_VIEW)
_VIEW_OFFSETS = np.cumulative_sum(_BUCKETS_PER_VIEW, include_initial=True)
_MAX_SHAPE_LENGTH = 12

_BLOCK_ROWS = 512
_POWER_ITERATIONS = 4


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN classifier holding labelled unit vectors, plus the IDF weights and SVD components used to embed texts."""

    term_weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        corpus: DataFrame,
        text_col: str = "text",
        label_col: str = "label",
        dimensions: int = 48,
        sample_bytes: int = 16 << 20,
        max_examples: int = 8_000,
    ) -> Self:
        """Fit the classifier on labelled examples, where 1 means good quality. Null labels are ignored.

        Term weights are inverse document frequencies over the whole ``corpus``. The components are the top singular
        vectors of a sample of the examples. The sample is limited to ``max_examples`` texts and about
        ``sample_bytes``, which also bounds the size of the broadcast model.
        """
        term_weights = _compute_idf(corpus.select(text_column(text_col).alias("text")))
        sample = collect_training_sample(
            binary_examples(examples, text_col, label_col), sample_bytes, balanced=False
        )
        texts, labels = (column[:max_examples] for column in sample)
        matrix = np.empty((len(texts), _NUM_TERMS), np.float32)
        for block in _block_slices(texts):
            matrix[block] = _compute_tf_idf(_count_terms(texts[block]), term_weights)
        axes = _top_singular_vectors(matrix, dimensions)
        return cls(
            term_weights,
            axes,
            _normalize_rows((matrix @ axes).astype(np.float64)),
            labels.astype(np.float64),
        )

    def score(
        self, documents: DataFrame, text_col: str = "text", neighbours: int = 9
    ) -> DataFrame:
        """Add ``score``, the mean label of the nearest neighbours weighted by cosine similarity, without a shuffle.

        Similarities to all labelled vectors are computed one block of documents at a time. Examples tied with the last
        of the ``neighbours`` are included, and negative similarities count as 0. Null texts are treated as empty. A
        text with no similar example gets the mean of all labels, or 0.5 if there were no examples.
        """
        model = documents.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> pa.StructArray:
            scores = [
                model.value.vote(model.value.embed(texts[block]), neighbours)
                for block in _block_slices(texts)
            ]
            return struct_array({"score": np.concatenate(scores)})

        return with_text_results(documents, score_batch, "score double", text_col)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector in the latent space."""
        return _normalize_rows(
            _compute_tf_idf(_count_terms(texts), self.term_weights) @ self.axes
        )

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Score each latent vector by a similarity-weighted vote of its nearest neighbours."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosines = (vectors @ self.vectors.T).round(9)
        kth = max(len(self.labels) - neighbours, 0)
        nearest = np.nonzero(
            (cosines >= np.partition(cosines, kth, axis=1)[:, [kth]]) & (cosines > 0)
        )
        weight = np.bincount(nearest[0], cosines[nearest], len(vectors))
        positive_weight = np.bincount(
            nearest[0], cosines[nearest] * self.labels[nearest[1]], len(vectors)
        )
        return np.divide(
            positive_weight,
            weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=weight > 0,
        )


def _block_slices(texts: pa.Array) -> list[slice]:
    return [
        slice(start, min(start + _BLOCK_ROWS, chunk.stop))
        for chunk in byte_slices(texts)
        for start in range(chunk.start, chunk.stop, _BLOCK_ROWS)
    ]


def _count_terms(column: pa.Array) -> np.ndarray:
    """Build the document-term count matrix. Each whitespace-delimited token contributes one term per feature view.

    Spelling is the lowercased token. Shape combines its length with the classes of its first, middle and last
    characters. Repetition records whether it equals the previous token, and whether it ends a trigram already seen in
    the text.
    """
    texts = Texts.as_characters(column)
    kinds = character_kinds().take(texts.units)
    lowered = lower_case().take(texts.units)
    tokens = texts.runs(kinds != SPACE)
    row_ids = tokens.owners
    spelling = hash_spans(lowered, tokens.starts, tokens.ends)

    def classify(pos: np.ndarray) -> np.ndarray:
        return np.where(
            kinds[pos] == SYMBOL,
            lowered[pos] + 16,
            kinds[pos] + 8 * (lowered[pos] != texts.units[pos]),
        )

    lengths = np.minimum(tokens.ends - tokens.starts, _MAX_SHAPE_LENGTH) // 4
    shape = hash_combine(
        lengths,
        classify(tokens.starts),
        classify((tokens.starts + tokens.ends - 1) // 2),
        classify(tokens.ends - 1),
    )

    lag1, lag2 = (
        np.roll(spelling, offset) * (row_ids == _lag(row_ids, offset))
        for offset in (1, 2)
    )
    repetition = 2 + (spelling == lag1).astype(np.uint64)
    repetition[factorize(hash_combine(row_ids, spelling, lag1, lag2))[0]] -= 2

    counts = np.zeros((len(texts), _NUM_TERMS))
    for terms, buckets, start in zip(
        (spelling, shape, repetition), _BUCKETS_PER_VIEW, _VIEW_OFFSETS
    ):
        indices = row_ids * buckets + (terms % buckets).view(np.int64)
        counts[:, start : start + buckets] = np.bincount(
            indices, minlength=len(texts) * buckets
        ).reshape(-1, buckets)
    counts[:, -1] = tokens.counts == 0
    return counts


def _lag(values: np.ndarray, offset: int) -> np.ndarray:
    return np.concatenate([np.full(offset, -1), values])[: len(values)]


def _compute_idf(corpus: DataFrame) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_freqs = sum(
            (_count_terms(batch["text"][block]) > 0).sum(axis=0)
            for block in _block_slices(batch["text"])
        )
        return pa.record_batch(
            {
                "term": np.arange(_NUM_TERMS + 1),
                "texts": np.append(doc_freqs, len(batch)),
            }
        )

    counts = dict(
        map_texts(corpus, count_doc_freqs, "term long, texts long")
        .groupBy("term")
        .sum("texts")
        .collect()
    )
    *doc_freqs, num_docs = (counts.get(term, 0) for term in range(_NUM_TERMS + 1))
    return 1 + np.log((1 + num_docs) / (1 + np.array(doc_freqs)))


def _compute_tf_idf(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    """Compute sublinear TF-IDF, L2-normalising each view so that the larger views do not dominate the small one."""
    return np.hstack(
        [
            _normalize_rows(view)
            for view in np.split(
                np.sqrt(counts) * term_weights, _VIEW_OFFSETS[1:-1], axis=1
            )
        ]
    )


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, computed by randomised subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    projected = matrix @ basis
    return (
        basis
        @ np.linalg.eigh(projected.T @ projected).eigenvectors[:, ::-1][
            :, : min(dimensions, len(matrix))
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-3)
