"""Sample distinct SentencePiece segmentations of texts and decode piece ids back to text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tillhouse.functions.columns import quoted
from tillhouse.llm.arrays import (
    hash_combine,
    factorize,
    hash_spans,
    list_array,
    counts_to_offsets,
    struct_array,
)
from tillhouse.llm.lattice import GumbelSearch, Lattice, PieceTrie
from tillhouse.llm.tasks import ship_package, with_text_results
from tillhouse.llm.text import Spans, to_strings

_SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
_RESULT_SCHEMA = "samples array<struct<ids array<int>, log_prob double, log_inclusion double>>, lossless boolean"


def sample_segmentations(
    documents: DataFrame,
    model_file: str,
    num_samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample segmentations of each full text without replacement, adding ``samples`` and ``lossless`` columns.

    Each sample holds its piece ``ids``, its ``log_prob`` (natural log) over all segmentations of the text, and
    ``log_inclusion``, its log inclusion probability given the Gumbel-perturbed score of the best unsampled
    segmentation. Weighting samples by ``exp(log_prob - log_inclusion)`` gives unbiased estimates. A lower ``alpha``
    flattens the distribution. ``lossless`` is true if every sample decodes to exactly the original text, which the
    model's normalisation may prevent.

    Sampling depends only on the seed, key and text, so results are identical for duplicate rows and across reruns,
    regardless of partitioning. A null key is treated like any other key. A text with fewer than ``num_samples``
    segmentations returns all of them; an empty or null text returns one sample with no ids. The model file is read on
    the driver and broadcast, and no shuffle is needed.
    """
    if num_samples < 1:
        raise ValueError("At least one sample must be asked for.")
    model = documents.sparkSession.sparkContext.broadcast(PieceModel(model_file, alpha))

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> pa.StructArray:
        return model.value.sample(texts, seeds.to_numpy().view(np.uint64), num_samples)

    return with_text_results(
        documents,
        sample_batch,
        _RESULT_SCHEMA,
        text,
        xxhash64(lit(seed), col(quoted(key))),
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode lists of piece ids into a text column. A null list gives null; a null or unknown id gives ``⁇``."""
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            to_strings(model.value.decode(id_lists)),
            pa.string(),
            mask=np.asarray(id_lists.is_null()),
        )

    ship_package(df.sparkSession)
    return df.withColumn(
        text, arrow_udf(decode, "string")(col(quoted(ids)).cast("array<long>"))
    )


class PieceModel:
    """A SentencePiece model's normaliser and vocabulary, with a probability for each piece.

    Unigram model scores are log probabilities. BPE model scores only rank the pieces, so their probabilities are
    derived from rank using Zipf's law.
    """

    def __init__(self, model_file: str, alpha: float = 1.0):
        self._processor = model = SentencePieceProcessor(model_file=str(model_file))
        self._adds_space = model.normalize("a").startswith(_SPACE_SYMBOL)
        surfaces = []
        matchable_pieces = {}
        byte_pieces = {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes([int(piece.strip("<>"), 16)]))
                byte_pieces[surfaces[-1]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_SYMBOL, " ").encode())
                if not model.is_unused(piece_id):
                    matchable_pieces[surfaces[-1]] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())

        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        if (scores == scores.round()).all():
            ranked_ids = sorted(
                matchable_pieces.values(), key=lambda piece_id: -scores[piece_id]
            )
            zipf = 1 / np.arange(1, len(ranked_ids) + 1)
            scores[ranked_ids] = np.log(zipf / zipf.sum())
        fallback_ids = [byte_pieces[byte] for byte in sorted(byte_pieces)] or [
            model.unk_id()
        ]
        self.trie = PieceTrie(matchable_pieces, alpha * scores, fallback_ids)

    def sample(
        self, column: pa.Array, seeds: np.ndarray, num_samples: int
    ) -> pa.StructArray:
        """Sample segmentations for a batch of texts."""
        content, segments = self._segments(column)
        first_indices, codes = factorize(
            hash_spans(content, segments.starts, segments.ends)
        )
        lattice = Lattice(
            content,
            segments.starts[first_indices],
            segments.ends[first_indices],
            self.trie,
        )
        roots = lattice.roots[codes]
        text_ids = segments.owners
        segment_seeds = hash_combine(
            seeds[text_ids], np.arange(len(text_ids)) - segments.offsets[text_ids]
        )
        search = GumbelSearch(
            lattice,
            roots,
            [lattice.walk(roots, segment_seeds + i) for i in range(num_samples)],
        )

        results = [
            search.top(*bounds, seed)
            for bounds, seed in zip(pairwise(segments.offsets.tolist()), seeds.tolist())
        ]
        paths = [path for text_paths, _ in results for path in text_paths]
        counts = np.array([len(text_paths) for text_paths, _ in results])
        edges = [path.edges for path in paths]
        ids = list_array(
            counts_to_offsets(np.array(list(map(len, edges)))),
            lattice.pieces.take(np.concatenate(edges)),
        )
        log_probs = np.array([path.suffixes[0] for path in paths])
        log_inclusion = _log_inclusion_probability(
            log_probs - np.repeat([threshold for _, threshold in results], counts)
        )

        originals = (
            column.cast(pa.large_binary())
            .fill_null(b"")
            .take(np.repeat(np.arange(len(column)), counts))
        )
        matches_original = np.asarray(pc.equal(self.decode(ids), originals))
        offsets = counts_to_offsets(counts)
        samples = struct_array(
            {"ids": ids, "log_prob": log_probs, "log_inclusion": log_inclusion}
        )
        lossless = np.logical_and.reduceat(matches_original, offsets[:-1])
        return struct_array(
            {"samples": list_array(offsets, samples), "lossless": lossless}
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space if encoding adds one."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(in_vocabulary, ids, self._processor.unk_id())
        )
        grouped = list_array(
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            surfaces,
        )
        decoded = pc.binary_join(grouped, pa.scalar(b"", pa.large_binary()))
        if not self._adds_space:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def _segments(self, column: pa.Array) -> tuple[np.ndarray, Spans]:
        """Normalise and concatenate the texts, then split them at every boundary that no piece can span."""
        texts = [
            self._processor.normalize(text).replace(_SPACE_SYMBOL, " ").encode()
            for text in to_strings(column)
        ]
        content = np.frombuffer(b"".join([*texts, b" "]), np.uint8)
        text_offsets = counts_to_offsets(np.array(list(map(len, texts))))
        is_boundary = np.append(True, self.trie.separable(content))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return content, Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, text_offsets)
        )


def _log_inclusion_probability(margins: np.ndarray) -> np.ndarray:
    """Return ``log P(Gumbel(location) > threshold)`` for each margin, defined as ``location - threshold``."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    )
