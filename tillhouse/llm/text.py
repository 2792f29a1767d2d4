"""Flat-array representation of text batches, so tasks can avoid Python loops over words or characters."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import hash_spans, counts_to_offsets, counts_to_group_ids

SPACE, SYMBOL, DIGIT, MARK, LETTER = range(5)

# No character beyond Unicode's first two planes is cased or combines with a letter.
_END_OF_ALPHABETS = 0x20000


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.full(len(characters), SYMBOL, np.uint8)
    char_classes[np.strings.isspace(characters)] = SPACE
    char_classes[np.strings.isdigit(characters)] = DIGIT
    char_classes[
        [
            code
            for code in range(_END_OF_ALPHABETS)
            if unicodedata.category(chr(code))[0] == "M"
        ]
    ] = MARK
    char_classes[np.strings.isalpha(characters)] = LETTER
    return char_classes


@cache
def lower_case() -> np.ndarray:
    """Return a lowercase lookup table. Each code point maps to a single code point, so offsets stay valid."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[:_END_OF_ALPHABETS] = [
        ord(chr(code).lower()[0]) for code in range(_END_OF_ALPHABETS)
    ]
    return code_points


@dataclass(frozen=True)
class Spans:
    """Ordered spans in a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return counts_to_group_ids(self.counts)


@dataclass(frozen=True)
class Texts:
    """Concatenated, newline-terminated texts, stored as bytes or code points. Null texts are treated as empty."""

    units: np.ndarray
    offsets: np.ndarray

    @classmethod
    def as_bytes(cls, column: pa.Array) -> Self:
        """Flatten an Arrow column into UTF-8 bytes."""
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(np.frombuffer(b"\n".join([*texts, b""]), np.uint8), _offsets(texts))

    @classmethod
    def as_characters(cls, column: pa.Array) -> Self:
        """Flatten an Arrow column into Unicode code points."""
        texts = to_strings(column)
        return cls(
            np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4"),
            _offsets(texts),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted spans by the text that contains them."""
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs where ``mask`` is true. The mask must be false at newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(boundaries[::2].copy(), boundaries[1::2].copy())


def to_strings(column: pa.Array) -> list[str]:
    """Convert an Arrow column to Python strings. Spark allows invalid UTF-8, which is replaced with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and each text's word count."""
    texts = Texts.as_bytes(pc.ascii_lower(column))
    is_space = (texts.units == ord(" ")) | (
        (texts.units >= ord("\t")) & (texts.units <= ord("\r"))
    )
    words = texts.runs(~is_space)
    return hash_spans(texts.units, words.starts, words.ends), words.counts


def _offsets(texts: list[str] | list[bytes]) -> np.ndarray:
    return counts_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
