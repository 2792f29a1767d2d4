"""NumPy building blocks for the work inside a task: hashing, ragged arrays and lookups."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Few enough for the working arrays to stay in the processor's cache.
_SPAN_BATCH_SIZE = 8192


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all others."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_combine(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some integer columns."""
    hashes = mix64(first.astype(np.uint64, copy=False) + GOLDEN_RATIO_64)
    for column in others:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def eight_byte_windows(units: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each byte of an array, as one number each. Zeros follow the end."""
    padded = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the content of each span of an array."""
    windows = eight_byte_windows(units)
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), _SPAN_BATCH_SIZE):
        part = slice(first, first + _SPAN_BATCH_SIZE)
        low = starts[part] * units.itemsize
        high = ends[part] * units.itemsize
        counts = (high - low + 7) >> 3
        at = concat_ranges(low, counts, step=8)
        left = np.repeat(high, counts) - at
        chunks = windows[at] & LOW_BYTE_MASKS.take(left, mode="clip")
        hashes[part] = sum_groups(
            mix64(chunks + left.view(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(counts),
        )
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups starts, and where the last one ends."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The number of the group that each element of some consecutive groups belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Many ``range`` calls end to end."""
    offsets = counts_to_offsets(counts) * step
    return np.arange(0, offsets[-1], step) + np.repeat(starts - offsets[:-1], counts)


def sum_groups(integers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each of some consecutive groups, which may be empty."""
    return np.diff(np.cumulative_sum(integers, include_initial=True)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal consecutive rows."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct keys as they appear. Returns where each first appears, and every key's number."""
    numbers = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return run_offsets(np.maximum.accumulate(numbers))[:-1], numbers


def argsort_uint64(keys: np.ndarray) -> np.ndarray:
    """``argsort`` for unsigned 64-bit keys that mostly differ in their high bits.

    NumPy sorts values three times as fast as positions. So the positions ride along in the low bits, and a second
    sort, which finds next to nothing to do, settles what those bits would have.
    """
    low_bits = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~low_bits | np.arange(len(keys), dtype=np.uint64)) & low_bits
    ).view(np.int64)
    return order.take(np.argsort(keys.take(order), kind="stable"))


def balanced_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence into slices of about equal weight, none exceeding ``limit`` by more than one element's."""
    totals = counts_to_offsets(weights)
    count = max(-(-totals[-1] // limit), 1)
    cuts = np.searchsorted(totals, np.arange(count) * (totals[-1] / count))
    return [
        slice(start, stop)
        for start, stop in pairwise(np.unique([*cuts, len(weights)]).tolist())
    ]


def struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Columns as one Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive groups of values as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of an Arrow column of lists, and how many each row has. A null row has none."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


class KeyIndex:
    """Finds many keys at once in a fixed array of distinct 64-bit keys, several times faster than binary search."""

    def __init__(self, keys: np.ndarray):
        scrambled = keys.view(np.uint64) * GOLDEN_RATIO_64
        order = argsort_uint64(scrambled)
        bits = len(keys).bit_length() + 1
        self._shift = 64 - bits
        self._keys = np.append(scrambled[order], LOW_BYTE_MASKS[8])
        self._positions = np.append(order, -1)
        self._directory = counts_to_offsets(
            np.bincount(self._slots(scrambled), minlength=1 << bits)
        ).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        scrambled = keys.view(np.uint64) * GOLDEN_RATIO_64
        at = self._directory[self._slots(scrambled)].astype(np.int64)
        behind = np.flatnonzero(self._keys[at] < scrambled)
        while behind.size:
            at[behind] += 1
            behind = behind[self._keys[at[behind]] < scrambled[behind]]
        return np.where(self._keys[at] == scrambled, self._positions[at], -1)

    def _slots(self, scrambled: np.ndarray) -> np.ndarray:
        return (scrambled >> self._shift).view(np.int64)
