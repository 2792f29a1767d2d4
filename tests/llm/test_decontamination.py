import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import collect_by_doc_id, create_documents_df, create_df, prose
from tests.support import collect_row_multiset
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import LeakRule, find_benchmark_leaks


def create_benchmark_df(spark, rows):
    return create_df(spark, list(rows), "item_id long, text string")


def folded(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, evaluating the full DP table."""
    code_points = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(passage, 1):
        costs = np.append(
            row, np.minimum(costs[:-1] + (code_points != ord(char)), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def find_leaks_brute_force(text, items, rule):
    edits_by_item = {}
    for item_id, item in enumerate(map(folded, items)):
        last_start = max(len(item) - rule.passage_chars, 0)
        passages = [
            item[i : i + rule.passage_chars]
            for i in (*range(0, last_start, (rule.passage_chars + 1) // 2), last_start)
        ]
        edits = min(
            min_substring_edit_distance(passage, folded(text)) for passage in passages
        )
        if len(item) >= rule.min_chars and edits <= int(
            len(passages[0]) * rule.error_rate + 1e-9
        ):
            edits_by_item[item_id] = edits
    return edits_by_item


def add_typos(rng, text, rate):
    """Return the text with random character deletions, insertions and substitutions."""
    return "".join(
        rng.choice(["", c + "q", "z"]) if rng.random() < rate else c for c in text
    )


def make_corpus(count):
    rng = Random(2)
    items = [
        prose(seed, 3)[:size] for seed, size in enumerate([12, 22, 31, 45, 80, 125])
    ] + ["ab" * 50]
    texts = []
    for seed in range(100, 100 + count):
        leak = add_typos(rng, rng.choice(items), rng.choice([0, 0.05, 0.1, 0.12, 0.15]))
        texts.append(
            rng.choice(["", prose(seed, 1)])
            + leak
            + rng.choice(["", prose(-seed * 9, 1)])
        )
    return items, [*texts, items[4][:40], items[4][40:]]


def least_edits(matches):
    return {
        match["item_id"]: match["edits"]
        for match in sorted(matches, key=lambda match: -match["edits"])
    }


@pytest.mark.parametrize(
    ("rule", "block_bytes"), [(LeakRule(), 1 << 20), (LeakRule(41, 0.2, 10), 200)]
)
def test_filtered_search_matches_brute_force_alignment(spark, rule, block_bytes):
    items, texts = make_corpus(120)
    documents = create_documents_df(spark, texts)
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    rows = collect_by_doc_id(
        find_benchmark_leaks(documents, benchmark_df, rule, block_bytes=block_bytes)
    )
    expected = [find_leaks_brute_force(text, items, rule) for text in texts]
    assert [
        least_edits(rows[doc_id]["matches"]) for doc_id in range(len(texts))
    ] == expected
    assert 40 < sum(map(bool, expected)) < len(texts)


def test_no_missed_matches_across_batches_or_false_matches_across_texts(monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 300)
    items, texts = make_corpus(30)
    index = decontamination._PassageIndex(
        pa.array(range(len(items))), pa.array(items), LeakRule()
    )
    matches = index.search(pa.array(texts)).to_pylist()
    assert list(map(least_edits, matches)) == [
        find_leaks_brute_force(text, items, LeakRule()) for text in texts
    ]


def test_match_offsets_refer_to_original_text(spark):
    item = prose(1, 4)
    prefix, leak = "É!!  ça ... ", item.upper().replace(" ", " ## ").rstrip(".")
    result_df = find_benchmark_leaks(
        create_documents_df(spark, [f"{prefix}{leak} zz"]),
        create_benchmark_df(spark, [(7, item)] * 2),
    )
    assert collect_by_doc_id(result_df)[0]["matches"] == [
        {"item_id": 7, "start": len(prefix), "end": len(prefix + leak), "edits": 0}
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    item = prose(1, 3, "bb")
    benchmark_df = create_benchmark_df(
        spark, [(None, item), (1, None), (2, ""), (3, "?!")]
    )
    rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, prose(2, 30_000) + item),
        (5, "?!"),
    ]
    documents = create_documents_df(spark, rows).withColumns(
        {"matches": lit(0), "_found": lit("mine")}
    )
    assert collect_row_multiset(
        find_benchmark_leaks(documents, benchmark_df),
        "doc_id",
        "contaminated",
        "_found",
    ) == {
        (1, True, "mine"): 2,
        **{(doc_id, doc_id in (None, 4), "mine"): 1 for doc_id in (None, 2, 3, 4, 5)},
    }


def test_handles_empty_tables(spark):
    assert (
        find_benchmark_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, prose(1))])
        ).collect()
        == []
    )
    assert not collect_by_doc_id(
        find_benchmark_leaks(
            create_documents_df(spark, [prose(1)]), create_benchmark_df(spark, [])
        )
    )[0]["contaminated"]
