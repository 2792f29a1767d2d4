import math
from collections import Counter
from functools import cache
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import collect_by_doc_id, create_documents_df, plain_words, prose
from tests.support import collect_row_multiset
from tillhouse.llm import katz
from tillhouse.llm.katz import KatzModel

END = " "


def zipf_texts(seed, count):
    rng = Random(seed)
    vocabulary = [f"w{rank}" for rank in range(1, 900)]
    weights = [rank**-1.2 for rank in range(1, 900)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(25)))
        for _ in range(count)
    ]


def build_reference_scorer(texts, order, k=5):
    """Build a dictionary-based reference scorer from the textbook Katz backoff formulas."""
    counts = Counter()
    for text in texts:
        tokens = (END, *plain_words(text), END)
        stops = range(2, len(tokens) + 1)
        counts.update(
            tokens[stop - n : stop]
            for stop in stops
            for n in range(1, min(order, stop) + 1)
        )
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())

    def discounted_count(ngram):
        n, r = len(ngram), counts[ngram]
        if r > k or not count_of_counts[n, 1]:
            return r
        correction = (k + 1) * count_of_counts[n, k + 1] / count_of_counts[n, 1]
        discount = (
            (r + 1) * count_of_counts[n, r + 1] / count_of_counts[n, r] / r - correction
        ) / (1 - correction)
        return r * discount if 0 < discount < 1 else r

    @cache
    def get_total_and_backoff(context):
        continuations = [ngram for ngram in counts if ngram[:-1] == context]
        total = sum(counts[ngram] for ngram in continuations)
        discounted_total = sum(map(discounted_count, continuations))
        total += discounted_total == total
        lower_order_mass = (
            sum(probability(ngram[1:]) for ngram in continuations) if context else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(ngram):
        total, backoff = get_total_and_backoff(ngram[:-1])
        if ngram in counts:
            return discounted_count(ngram) / total
        return backoff * (probability(ngram[1:]) if ngram[1:] else 1)

    def score(text):
        tokens = (END, *plain_words(text), END)
        return sum(
            math.log10(probability(tokens[max(stop - order, 0) : stop]))
            for stop in range(2, len(tokens) + 1)
        )

    return score


TRAINING_TEXTS = [*zipf_texts(0, 300), None, "", *["always this"] * 8]


@pytest.fixture(scope="module")
def bigrams(spark):
    return KatzModel.fit(create_documents_df(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_implementation(spark, monkeypatch, order):
    monkeypatch.setattr(katz, "_SHORT_CODES", 50)
    monkeypatch.setattr(katz, "_CHUNK_BYTES", 1000)
    monkeypatch.setattr(katz, "_TOKENS_PER_SHARD", 300)
    texts = [*TRAINING_TEXTS[-40:], *zipf_texts(1, 40), "Always NEW words", "always w1"]
    rows = collect_by_doc_id(
        KatzModel.fit(create_documents_df(spark, TRAINING_TEXTS), order).score(
            create_documents_df(spark, texts)
        )
    )
    expected = list(map(build_reference_scorer(TRAINING_TEXTS, order), texts))
    assert [rows[doc_id]["score"] for doc_id in range(len(texts))] == pytest.approx(
        expected, rel=1e-9
    )


def test_stored_probabilities_sum_to_one_for_every_context(bigrams):
    entries = {}
    for shard in bigrams.table.toArrow().to_batches(max_chunksize=1):
        entries.update(
            (tuple(ngram), entry) for ngram, entry in zip(*katz.decode_shard(shard))
        )
    discounted = {
        ngram: bigrams.discounts.applied(len(ngram), entry[:1])[0]
        for ngram, entry in entries.items()
    }
    unigram_probs = {
        ngram: mass / bigrams.discounts.unigram_total
        for ngram, mass in discounted.items()
        if len(ngram) == 1
    }
    for context in unigram_probs:
        total, backoff = (
            entries[context][katz.TOTAL],
            10 ** entries[context].view(float)[katz.LOG_BACKOFF],
        )
        in_vocab_mass = sum(
            discounted.get(context + word, 0) / total or backoff * prob
            for word, prob in unigram_probs.items()
        )
        assert (
            in_vocab_mass + backoff * bigrams.discounts.unknown_share
            == pytest.approx(1, abs=1e-12)
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark, bigrams):
    long_text = prose(1, 40_000)
    rows = [
        (1, "W1 zz"),
        (1, "W1 zz"),
        (None, "w2"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    scored_df = bigrams.score(
        create_documents_df(spark, rows).withColumns(
            {"key": lit(0), "score": lit("old")}
        )
    )
    assert collect_row_multiset(scored_df, "doc_id", "n_tokens", "n_known") == {
        (1, 3, 2): 2,
        (None, 2, 2): 1,
        (2, 1, 1): 1,
        (3, 1, 1): 1,
        (4, len(long_text.split()) + 1, 1): 1,
    }
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_save_and_load_preserves_scores(spark, tmp_path, bigrams):
    bigrams.save(f"{tmp_path}/model")
    documents = create_documents_df(spark, zipf_texts(2, 10))
    assert collect_row_multiset(
        KatzModel.load(spark, f"{tmp_path}/model").score(documents)
    ) == collect_row_multiset(bigrams.score(documents))


def test_handles_empty_tables(spark, bigrams):
    assert bigrams.score(create_documents_df(spark, [])).collect() == []
    scored_df = KatzModel.fit(create_documents_df(spark, [])).score(
        create_documents_df(spark, ["a b"])
    )
    assert collect_row_multiset(scored_df) == {(0, 3, 0, 0, 0): 1}
