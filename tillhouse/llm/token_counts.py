"""Exact token counting that avoids transferring tokens between Python and Spark."""

import os
from collections.abc import Sequence
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    balanced_slices,
    factorize,
    hash_spans,
    struct_array,
    sum_groups,
)
from tillhouse.llm.tasks import BATCH_BYTES, with_text_results
from tillhouse.llm.text import SPACE, Texts, character_kinds

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32
_SPACE_SYMBOL = ord("\N{LOWER ONE EIGHTH BLOCK}")

# Every pair of these varied words is encoded up front to check that splitting on spaces preserves token counts.
_PROBE_WORDS = (
    "of",
    "the",
    "New",
    "York",
    "it",
    "'s",
    "12",
    "345",
    ".",
    "(a)",
    "é",
    "́",
    "ΟΔΟΣ",
    "中文",
)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text without added special tokens, truncation or padding.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece ``.model``, read on the driver and broadcast.
    Special token strings in a text get the tokenizer's default handling. A null or empty text has 0 tokens.

    Texts are split at spaces that no token can span, so a long text needs no more memory than many short ones. The
    pieces are encoded in batches of about ``batch_bytes``, and each worker caches counts to avoid re-encoding. If the
    tokenizer depends on context across spaces, texts are encoded whole instead. No shuffle is needed.
    """
    counter = documents.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer_file, batch_bytes)
    )

    def count_batch(texts: pa.Array) -> pa.StructArray:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return struct_array({"n_tokens": counter.value.count(texts)})

    return with_text_results(
        documents, count_batch, "n_tokens long", text, batch_bytes=batch_bytes
    )


class TokenCounter:
    """A tokenizer wrapper that splits texts where safe and keeps a bounded cache of token counts for short pieces."""

    def __init__(self, tokenizer_file: str, batch_bytes: int = BATCH_BYTES):
        self._batch_bytes = batch_bytes
        self._remembered: dict[str, int] = {}
        if Path(tokenizer_file).suffix == ".model":
            self._tokenizer = SentencePieceProcessor(model_file=str(tokenizer_file))
            vocabulary = self._tokenizer.id_to_piece(list(range(len(self._tokenizer))))
            special_tokens = []
        else:
            self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            vocabulary = self._tokenizer.get_vocab()
            special_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
        self.dropped_at_cuts = (
            None
            if any(map(_spans_words, vocabulary))
            else self._try_cuts(special_tokens)
        )

    def count(self, column: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        texts = Texts.as_characters(column)
        split_points = (
            _find_single_spaces(texts)
            if self.dropped_at_cuts is not None
            else np.array([], np.int64)
        )
        split_offsets = np.searchsorted(split_points, texts.offsets)
        pieces = texts.spans(
            np.insert(
                split_points + (self.dropped_at_cuts or 0),
                split_offsets[:-1],
                texts.offsets[:-1],
            ),
            np.insert(split_points, split_offsets[1:], texts.offsets[1:] - 1),
        )
        first_indices, codes = factorize(
            hash_spans(texts.units, pieces.starts, pieces.ends)
        )
        batch_text = texts.units.tobytes().decode("utf-32-le")
        distinct_pieces = [
            batch_text[start:end]
            for start, end in zip(
                pieces.starts[first_indices].tolist(),
                pieces.ends[first_indices].tolist(),
            )
        ]
        return sum_groups(self._lengths(distinct_pieces)[codes], pieces.offsets)

    def _lengths(self, pieces: list[str]) -> np.ndarray:
        token_counts = np.fromiter(
            map(self._remembered.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        cache_misses = np.flatnonzero(token_counts < 0)
        uncached = [pieces[i] for i in cache_misses.tolist()]
        for batch_slice in balanced_slices(
            np.array([len(piece.encode()) for piece in uncached], np.int64),
            self._batch_bytes,
        ):
            token_counts[cache_misses[batch_slice]] = batch_counts = self._encode(
                uncached[batch_slice]
            )
            if len(self._remembered) < _MAX_CACHED_PIECES:
                cacheable = (
                    pair
                    for pair in zip(uncached[batch_slice], batch_counts)
                    if len(pair[0]) <= _MAX_CACHED_PIECE_LENGTH
                )
                self._remembered.update(cacheable)
        return token_counts

    def _encode(self, texts: list[str]) -> list[int]:
        if isinstance(self._tokenizer, Tokenizer):
            return list(
                map(
                    len,
                    self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
                )
            )
        return list(map(len, self._tokenizer.encode(texts, num_threads=1)))

    def _try_cuts(self, special_tokens: Sequence[str]) -> int | None:
        """Return the characters to drop per split: 0, 1 if the tokenizer adds a prefix space, or None if unsafe."""
        pairs = [
            (left, right)
            for left in _PROBE_WORDS
            for right in (*_PROBE_WORDS, *special_tokens)
        ]
        pairs += [(right, left) for left, right in pairs]
        joined_counts = np.array(
            self._encode([f"{left} {right}" for left, right in pairs])
        )
        added_counts = joined_counts - self._encode([left for left, _ in pairs])
        for chars_to_drop in (0, 1):
            if (
                added_counts
                == self._encode([f" {right}"[chars_to_drop:] for _, right in pairs])
            ).all():
                return chars_to_drop
        return None


def _spans_words(token: str) -> bool:
    """Check whether a token contains a space or a common space marker after a non-whitespace character."""
    return any(space in token.lstrip(" ▁ĠĊčĉÂł") for space in " ▁Ġ")


def _find_single_spaces(texts: Texts) -> np.ndarray:
    is_non_space = (character_kinds().take(texts.units) != SPACE) & (
        texts.units != _SPACE_SYMBOL
    )
    return 1 + np.flatnonzero(
        is_non_space[:-2] & (texts.units[1:-1] == ord(" ")) & is_non_space[2:]
    )
