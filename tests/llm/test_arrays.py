import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tillhouse.llm.arrays import (
    KeyIndex,
    balanced_slices,
    factorize,
    hash_spans,
    argsort_uint64,
)
from tillhouse.llm.ngram_tables import pack_varints, unpack_varints
from tillhouse.llm.text import hash_words

UINT64_STRATEGY = st.integers(0, 2**64 - 1) | st.sampled_from(
    [0, 127, 128, 2**14, 2**21 - 1, 2**21, 2**63, 2**64 - 1]
)


@settings(deadline=None)
@given(st.sets(UINT64_STRATEGY), st.lists(UINT64_STRATEGY))
def test_key_index_finds_only_indexed_keys(keys, probe_keys):
    keys = list(keys)
    positions = KeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@settings(deadline=None)
@given(st.lists(UINT64_STRATEGY | st.integers(0, 9)))
def test_argsort_is_stable_even_when_only_low_bits_differ(keys):
    assert argsort_uint64(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)))
def test_factorize_assigns_codes_in_first_seen_order(keys):
    first_indices, codes = factorize(np.array(keys, np.int64))
    distinct = list(dict.fromkeys(keys))
    assert first_indices.tolist() == list(
        map(keys.index, distinct)
    ) and codes.tolist() == list(map(distinct.index, keys))


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=24))
def test_span_hashes_are_equal_iff_contents_are_equal(values):
    spans = [
        (start, end)
        for start in range(len(values) + 1)
        for end in range(start, len(values) + 1)
    ]
    hashes = hash_spans(np.array(values, np.uint8), *np.array(spans).T).tolist()
    contents = [tuple(values[start:end]) for start, end in spans]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1), st.integers(1, 100))
def test_balanced_slices_cover_input_with_bounded_weight(weights, limit):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in balanced_slices(np.array(weights), limit)
    ]
    assert sum(chunks, []) == weights and all(
        sum(chunk) <= limit + max(chunk) for chunk in chunks
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(UINT64_STRATEGY, UINT64_STRATEGY), min_size=1), min_size=1
    )
)
def test_varint_blocks_round_trip(groups):
    matrix = np.array(sum(groups, []), np.uint64)
    offsets = np.cumsum([0, *map(len, groups)])
    rows, bounds = unpack_varints(pack_varints(matrix, offsets)[1:], 2)
    assert (
        rows.tolist() == matrix[offsets[1] :].tolist()
        and bounds.tolist() == (offsets[1:] - offsets[1]).tolist()
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAÉé \t\x0b\r\n\x1c\xa0", max_size=12)))
def test_hash_words_uses_ascii_only_lowercasing_and_splitting(texts):
    hashes, counts = hash_words(pa.array(texts, pa.string()))
    expected = list(map(support.plain_words, texts))
    assert counts.tolist() == list(map(len, expected))
    assert (
        len(set(hashes))
        == len(set(sum(expected, [])))
        == len(set(zip(hashes, sum(expected, []))))
    )
