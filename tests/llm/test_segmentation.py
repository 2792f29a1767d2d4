import math
import struct
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    create_df,
    get_piece_model_path,
    prose,
)
from tillhouse.llm.arrays import counts_to_offsets
from tillhouse.llm.lattice import Lattice
from tillhouse.llm.segmentation import PieceModel, decode_pieces, sample_segmentations


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_piece_model_path())


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_piece_model_path(), alpha=0.2)


def draw(model, texts, num_samples):
    return model.sample(
        pa.array(texts, pa.string()),
        np.arange(len(texts), dtype=np.uint64),
        num_samples,
    ).to_pylist()


def enumerate_segmentations(processor, model, text):
    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:length]):
                yield from (
                    (piece_id, *tail_ids)
                    for tail_ids in iter_segmentations(suffix[length:])
                )

    weights = {
        ids: math.exp(model.trie.log_weights[list(ids)].sum())
        for ids in iter_segmentations(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_requesting_too_many_samples_returns_each_segmentation_once(library, model):
    expected = enumerate_segmentations(library, model, "the  cat")
    samples = draw(model, ["the  cat"], len(expected) + 3)[0]["samples"]
    assert len(samples) == len(expected) > 50
    assert {
        tuple(sample["ids"]): math.exp(sample["log_prob"]) for sample in samples
    } == pytest.approx(expected)
    assert {sample["log_inclusion"] for sample in samples} == {0}


def test_distribution_matches_sampling_without_replacement_and_inclusion_scores_are_unbiased(
    library, model
):
    probs = enumerate_segmentations(library, model, "to a, it")
    num_trials = 20_000
    trials = [row["samples"] for row in draw(model, ["to a, it"] * num_trials, 3)]
    expected = Counter()
    for (a, p), (b, q), (c, r) in permutations(probs.items(), 3):
        for position, ids in enumerate((a, b, c)):
            expected[position, ids] += p * q / (1 - p) * r / (1 - p - q)
    observed = Counter(
        (position, tuple(sample["ids"]))
        for samples in trials
        for position, sample in enumerate(samples)
    )
    for outcome, prob in expected.items():
        assert (
            abs(observed[outcome] - num_trials * prob)
            < 4.5 * math.sqrt(num_trials * prob) + 2
        )

    totals = [
        sum(
            math.exp(sample["log_prob"] - sample["log_inclusion"]) for sample in samples
        )
        for samples in trials
    ]
    assert np.mean(totals) == pytest.approx(1, abs=0.02)


def test_common_suffixes_share_lattice_nodes(model):
    words = [
        b" walking",
        b" talking",
        b" king",
        b"king",
        b" sing",
        b" nation",
        b" station",
        b" a",
    ]
    offsets = counts_to_offsets(np.array(list(map(len, words))))
    lattice = Lattice(
        np.frombuffer(b"".join(words), np.uint8), offsets[:-1], offsets[1:], model.trie
    )
    suffixes = {word[start:] for word in words for start in range(len(word) + 1)}
    assert len(lattice.first_edges) - 1 == len(suffixes)


def test_suffix_sharing_preserves_per_word_segmentations(library, model):
    words = ["relation", "elation", "inflation", "deflation", "reflation", "on"]
    for word, row in zip(words, draw(model, words, 600)):
        actual = {
            tuple(sample["ids"]): math.exp(sample["log_prob"])
            for sample in row["samples"]
        }
        assert actual == pytest.approx(enumerate_segmentations(library, model, word))


def test_sampling_is_independent_of_other_texts_in_batch(model):
    assert (
        draw(model, [prose(1, 3000), prose(2, 3000)], 3)[1]
        == draw(model, ["", prose(2, 3000)], 3)[1]
    )


def write_unigram_model(path, scores):
    """Manually serialize a SentencePiece unigram model without byte fallback. Each piece has a name, score and type."""
    pieces = [
        (b"<unk>", 0, 2),
        *((name.encode(), score, 1) for name, score in scores.items()),
    ]
    record_format = b"\n%c%s\x15%s\x18%c"
    records = [
        record_format % (len(name), name, struct.pack("<f", score), piece_type)
        for name, score, piece_type in pieces
    ]
    path.write_bytes(b"".join(b"\n%c%s" % (len(record), record) for record in records))
    return str(path)


def test_unigram_sampling_uses_model_scores(tmp_path):
    path = write_unigram_model(
        tmp_path / "u.model",
        {"▁": -1.5, "a": -2.25, "b": -2.5, "ab": -3.0, "▁a": -2.75, "ba": -4.5},
    )
    processor = SentencePieceProcessor(model_file=path)
    model = PieceModel(path)
    in_vocab_row, oov_row = draw(model, ["abab  ba", "a中b"], 100)
    ranked = sorted(in_vocab_row["samples"], key=lambda sample: -sample["log_prob"])
    assert sorted(sample["ids"] for sample in ranked) == sorted(
        processor.nbest_encode_as_ids("abab  ba", 100)
    )
    assert ranked[0]["ids"] == processor.encode("abab  ba")
    assert (
        np.ptp(
            [
                sample["log_prob"] - sum(map(processor.get_score, sample["ids"]))
                for sample in ranked
            ]
        )
        < 1e-9
    )
    assert (
        processor.encode("a中b") in [sample["ids"] for sample in oov_row["samples"]]
        and not oov_row["lossless"]
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(" \n\tabé中🙂𓀀<s>▁"), min_size=1, max_size=4))
def test_samples_are_distinct_and_match_sentencepiece_round_trip(library, model, texts):
    for text, row in zip(texts, draw(model, texts, 3)):
        encodings = [sample["ids"] for sample in row["samples"]]
        assert len(set(map(tuple, encodings))) == len(encodings)
        assert {library.decode(ids) for ids in encodings} == {
            library.decode(library.encode(text))
        }
        assert row["lossless"] == (library.decode(encodings[0]) == text)


def test_sampling_depends_on_seed_and_key_but_not_partitioning(spark):
    documents_df = create_documents_df(
        spark, [prose(1), prose(1), *map(prose, range(2, 12))]
    )
    baseline, repartitioned = (
        collect_by_doc_id(
            sample_segmentations(documents_df.repartition(n), get_piece_model_path())
        )
        for n in (1, 5)
    )
    reseeded = collect_by_doc_id(
        sample_segmentations(documents_df, get_piece_model_path(), seed=1)
    )
    assert baseline == repartitioned and baseline[0]["samples"] not in (
        baseline[1]["samples"],
        reseeded[0]["samples"],
    )


def test_edge_case_rows_round_trip_through_spark(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, " a\n"),
        (2, None),
        (3, ""),
        (4, prose(2, 20_000)),
        (5, "a" * 3000),
    ]
    encoded_df = sample_segmentations(
        create_documents_df(spark, rows).withColumn("samples", lit(0)),
        get_piece_model_path(),
    )
    exploded_df = encoded_df.select("doc_id", "text", "lossless", inline("samples"))
    results = (
        decode_pieces(exploded_df, get_piece_model_path(), text="decoded")
        .toArrow()
        .to_pylist()
    )
    assert all(
        row["lossless"] and row["decoded"] == (row["text"] or "") for row in results
    )
    assert Counter(row["doc_id"] for row in results) == {
        1: 4,
        None: 2,
        2: 1,
        3: 1,
        4: 2,
        5: 2,
    }
    assert len({tuple(row["ids"]) for row in results if row["doc_id"] == 1}) == 2
    assert (
        sample_segmentations(
            create_documents_df(spark, []), get_piece_model_path()
        ).collect()
        == []
    )


def test_decoding_skips_control_pieces_and_marks_unknown_ids(spark, library):
    hello_ids = library.encode("hello")
    encoded_df = create_df(
        spark,
        [(0, [1, *hello_ids, 2]), (1, [*hello_ids, 10**6, None]), (2, None)],
        "doc_id long, ids array<int>",
    )
    decoded = collect_by_doc_id(decode_pieces(encoded_df, get_piece_model_path()))
    assert [decoded[doc_id]["text"] for doc_id in range(3)] == [
        "hello",
        "hello ⁇  ⁇ ",
        None,
    ]
