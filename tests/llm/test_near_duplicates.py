from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import explode, lit

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    create_df,
    plain_words,
    prose,
    words,
)
from tests.support import NO_BROADCAST_CONF, collect_row_multiset, using_settings
from tillhouse.llm import near_duplicates
from tillhouse.llm.components import connected_components
from tillhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tillhouse.llm.sketches import SimilarityRule


def shingles(text, width):
    tokens = plain_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"w{rng.getrandbits(40)}"
    return edited


def make_near_duplicate_corpus():
    """Build copies above and below the similarity threshold, a chain of successive edits and boilerplate-heavy texts."""
    rng, texts = Random(5), []
    for length in (3, 4, 5, 12, 30, 60, 130, 400, 1500):
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, length // 30 + 1))
            for _ in range(9)
        ]
        texts += [original[: length * 4 // 5 + extra] for extra in range(3)]
    revision = words(rng, 200)
    for _ in range(25):
        texts.append(revision := apply_random_edits(rng, revision, 4))
    boilerplate = words(rng, 70)
    texts += [boilerplate + words(rng, suffix_length) for suffix_length in range(6, 46)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts] + ["A\tb", "a  B\n", "É", "é", "a\xa0b"]


@pytest.mark.parametrize("block_nodes", [2, 512])
@pytest.mark.parametrize(
    ("resemblance", "settings"),
    [(SimilarityRule(4), NO_BROADCAST_CONF), (SimilarityRule(5, 0.7, 64), {})],
)
def test_groups_match_all_pairs_comparison(
    spark, monkeypatch, resemblance, settings, block_nodes
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", block_nodes)
    texts = make_near_duplicate_corpus()
    sets = [shingles(text, resemblance.shingle_words) for text in texts]
    threshold_pct = round(100 * resemblance.threshold)
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    with using_settings(spark, settings):
        actual = collect_row_multiset(
            group_near_duplicates(create_documents_df(spark, texts), resemblance)
        )
    roots = reference_connected_components(range(len(sets)), edges)
    assert actual == {
        (doc_id, len(sets[doc_id]), root, root == doc_id): 1
        for doc_id, root in roots.items()
    }


def test_shingle_set_replication_is_bounded_for_large_group_and_common_passage(
    spark, monkeypatch
):
    rng = Random(1)
    replica_counts = []
    original_search = near_duplicates._search
    original = words(rng, 200)
    passage = words(rng, 60)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1000)] + [
        passage + words(rng, 60) for _ in range(1000)
    ]

    def search_spy(members_df, *args):
        replica_counts.append(members_df.select(explode("tiles")).count())
        return original_search(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_search", search_spy)
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", 16)
    rows = collect_by_doc_id(
        group_near_duplicates(create_documents_df(spark, map(" ".join, texts)))
    )
    assert [rows[doc_id]["component_id"] for doc_id in range(2000)] == [
        0
    ] * 1000 + list(range(1000, 2000))
    assert sum(replica_counts) < 5 * 1000


EDGE_CASE_ROWS = [
    (5, prose(1)),
    (5, prose(1)),
    (7, prose(1).upper()),
    (None, prose(1)),
    (None, prose(2)),
    (7, prose(3)),
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, ""),
    (9, prose(4, 20_000)),
    (8, prose(4, 19_000)),
]


def test_grouping_returns_one_result_per_edge_case_row(spark):
    actual = collect_row_multiset(
        group_near_duplicates(create_documents_df(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "component_id",
        "kept",
    )
    root_rows = {(doc_id, doc_id, True): 1 for doc_id in (None, 7, 1, 2, 3, 4, 8)}
    assert actual == {
        (5, 5, True): 2,
        (7, 5, False): 1,
        (None, 5, False): 1,
        (9, 8, False): 1,
        **root_rows,
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    conflicting_columns = {
        name: lit(name) for name in ("fingerprint", "_identity", "_rank", "key", "kept")
    }
    documents_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (5, prose(1) + " ")]
    ).withColumns(conflicting_columns)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_row_multiset(deduplicated_df.drop("text")) == {
        (doc_id, *conflicting_columns): 1 for doc_id in (5, None, 7, 1, 2, 3, 4, 8)
    }


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, 301),
        (301, 300),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        connected_components(create_df(spark, edges, "a long, b long")).collect()
    )
    assert actual == {node: root for node, root in roots.items() if node != root}
