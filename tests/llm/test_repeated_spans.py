import re
from itertools import chain
from random import Random

import pytest
from pyspark.sql.functions import length, lit

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    prose,
    reference_span_dedup,
    sentences,
    words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    capture_physical_plans,
    collect_row_multiset,
    using_settings,
)
from tillhouse.llm.repeated_spans import SpanRule, remove_repeated_spans


@pytest.mark.parametrize(
    ("rule", "settings"),
    [(SpanRule(), NO_BROADCAST_CONF), (SpanRule(2, 1, 10_000), {})],
)
def test_span_removal_matches_sequential_reference(spark, rule, settings):
    rng = Random(3)
    sentence_pool = [
        " ".join(words(rng, rng.choice([1, 2, 5, 9, 45]))) + f" {n}."
        for n in range(400)
    ]
    starts_by_doc = [
        [rng.randrange(400) for _ in range(rng.randrange(5))] for _ in range(70)
    ]
    documents = [
        [
            sentence
            for start in starts
            for sentence in sentence_pool[start : start + rng.randint(1, 8)]
        ]
        for starts in starts_by_doc
    ]
    documents.append(sentences(rng, 4) * 3)
    with using_settings(spark, settings):
        rows = collect_by_doc_id(
            remove_repeated_spans(
                create_documents_df(spark, map(" ".join, documents)), rule
            )
        )
    for doc_id, expected in enumerate(reference_span_dedup(documents, rule)):
        row, original = rows[doc_id], " ".join(documents[doc_id])
        assert (row["text"], row["n_sentences"] - row["n_removed"]) == (
            " ".join(expected),
            len(expected),
        )
        removed_offsets = {
            offset
            for span in row["removed"]
            for offset in range(span["start"], span["end"])
        }
        assert (
            "".join(
                char
                for offset, char in enumerate(original)
                if offset not in removed_offsets
            )
            == row["text"]
        )
    assert sum(row["n_removed"] for row in rows.values()) > 50


def test_span_removal_ignores_case_and_whitespace_and_preserves_line_breaks(spark):
    passage = prose(1, 4)
    cjk_text = "".join(f"{chr(0x4E00 + n) * 30}。" for n in range(3))
    texts = [
        passage,
        f'É "one." {passage.upper()}\nTwo.',
        f"One.\n{passage.replace(' ', '  ')} Ten.",
        cjk_text * 2,
    ]
    rows = collect_by_doc_id(remove_repeated_spans(create_documents_df(spark, texts)))
    assert [rows[n]["text"] for n in range(4)] == [
        passage,
        'É "one."\nTwo.',
        "One.\nTen.",
        cjk_text,
    ]


def test_detects_sentence_boundaries_with_trailing_brackets_and_markup(spark):
    passage = " ".join(f'**("{sentence}")**' for sentence in sentences(Random(1), 3))
    rows = collect_by_doc_id(
        remove_repeated_spans(
            create_documents_df(
                spark, [f"{passage} One.", f"Pi is 3.14!) {passage} Two."]
            )
        )
    )
    assert (rows[1]["text"], rows[1]["n_sentences"]) == ("Pi is 3.14!) Two.", 5)


def test_detects_unpunctuated_repeats_at_any_offset(spark):
    rng = Random(2)
    passages = [words(rng, 51) for _ in range(40)]
    parts = [
        (words(rng, n, "bb"), passage, words(rng, 9, "cc"))
        for n, passage in enumerate(passages * 2)
    ]
    rows = collect_by_doc_id(
        remove_repeated_spans(
            create_documents_df(spark, [" ".join(chain(*text)) for text in parts])
        )
    )
    assert [rows[doc_id]["n_removed"] > 0 for doc_id in range(80)] == [False] * 40 + [
        True
    ] * 40
    for doc_id, (prefix, _, suffix) in enumerate(parts):
        assert rows[doc_id]["text"].startswith(" ".join(prefix)) and rows[doc_id][
            "text"
        ].endswith(" ".join(suffix))


def test_passage_shared_by_all_documents_uses_salted_join(spark):
    documents_df = create_documents_df(
        spark, [f"{prose(0, 3)} Page {doc_id}." for doc_id in range(2500)]
    )
    results = []
    with using_settings(spark, NO_BROADCAST_CONF):
        plans = capture_physical_plans(
            spark, lambda: results.append(remove_repeated_spans(documents_df))
        )
        assert collect_row_multiset(results[0], "n_removed") == {(0,): 1, (3,): 2499}
    assert any(re.search(r"hashpartitioning\(span#\w+, _salt", plan) for plan in plans)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    short_text, long_text = prose(1), prose(2, 30_000)
    rows = [
        (4, short_text),
        (4, short_text),
        (None, short_text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (-8, long_text),
        (9, f"{long_text} End."),
    ]
    conflicting_columns = {
        "_rank": lit(1),
        "_key_hash": lit(2),
        "n_removed": lit("old"),
    }
    result_df = remove_repeated_spans(
        create_documents_df(spark, rows).withColumns(conflicting_columns)
    )
    assert collect_row_multiset(result_df, "doc_id", length("text"), "n_removed") == {
        (4, len(short_text), 0): 2,
        (None, 0, 6): 1,
        (1, None, 0): 1,
        (2, 0, 0): 1,
        (3, 2, 0): 1,
        (-8, len(long_text), 0): 1,
        (9, 4, 30_000): 1,
    }
    assert collect_row_multiset(result_df, "_rank", "_key_hash") == {(1, 2): 8}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
