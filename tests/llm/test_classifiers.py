"""Tests for training, prediction and edge-case handling in the language, toxicity and quality classifiers."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    create_df,
    prose,
    words,
)
from tillhouse.llm.language import LanguageIdentifier
from tillhouse.llm.quality import QualityClassifier
from tillhouse.llm.sampling import labelled_texts, collect_training_sample
from tillhouse.llm.toxicity import ToxicityTagger

# Synthetic insults.
INSULTS = ["grubwort", "grubwit", "snivelbag"]
TEXTS_WITHOUT_WORDS = [None, "", " \n", "123 ?! ́"]
INVALID_EXAMPLES = [(None, 1), ("", 0), (prose(0), None)]


def make_toxic_text(seed):
    rng = Random(seed)
    tokens = words(rng, 40) + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(tokens, len(tokens)))


def make_low_quality_text(seed):
    rng = Random(seed)
    return " ".join(
        [f"{word}###" for word in words(rng, 40)] if seed % 2 else words(rng, 2) * 25
    )


def create_examples_df(spark, rows):
    return create_df(spark, rows, "text string, label int")


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (prose(seed, language=language), language)
        for seed in range(30)
        for language in SYLLABLES
    ]
    invalid_rows = [(None, "aa"), ("12", "digits only"), (prose(0), None)]
    return LanguageIdentifier.fit(
        create_df(spark, rows + invalid_rows, "text string, lang string"), steps=25
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(make_toxic_text(seed), 1) for seed in range(40)] + [
        (prose(seed), 0) for seed in range(100, 180)
    ]
    return ToxicityTagger.fit(
        create_examples_df(spark, rows + INVALID_EXAMPLES), steps=40
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(prose(seed), 1) for seed in range(60)] + [
        (make_low_quality_text(seed), 0) for seed in range(40)
    ]
    examples_df = create_examples_df(spark, rows + INVALID_EXAMPLES[1:])
    return QualityClassifier.fit(examples_df, corpus=examples_df)


def test_detects_language_switch_at_correct_offset(spark, identifier):
    first = prose(900, 6, "bb")
    second = prose(901, 2, "cc")
    row = collect_by_doc_id(
        identifier.identify(create_documents_df(spark, [f"{first} {second}"]))
    )[0]
    assert row["lang_pred"] == "bb" and row["score"] == pytest.approx(
        len(first.split()) / row["n_words"], abs=0.03
    )
    assert row["segments"] == [
        {"lang": "bb", "start": 0, "end": len(first) - 1},
        {"lang": "cc", "start": len(first) + 1, "end": len(first) + len(second)},
    ]


def test_learned_transitions_favour_same_language(identifier):
    assert identifier.languages == ("aa", "bb", "cc")
    assert identifier.tagger.crf.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_language_is_undetermined_only_for_texts_without_letters(spark, identifier):
    rows = collect_by_doc_id(
        identifier.identify(
            create_documents_df(spark, [*TEXTS_WITHOUT_WORDS, "中", "1́a"])
        )
    )
    assert [
        (rows[i]["lang_pred"], rows[i]["score"], rows[i]["segments"]) for i in range(4)
    ] == [("und", 0, [])] * 4
    assert {rows[4]["lang_pred"], rows[5]["lang_pred"]} <= set(SYLLABLES)


def test_toxic_spans_match_insult_offsets(spark, tagger):
    text = f"É {prose(900)} GRUBWORT, {prose(901)} snivelbag! {prose(902)} Grubwit"
    rows = collect_by_doc_id(
        tagger.tag(
            create_documents_df(
                spark, [text, prose(903), prose(904, 5000), *TEXTS_WITHOUT_WORDS]
            )
        )
    )
    assert [text[span["start"] : span["end"]] for span in rows[0]["spans"]] == [
        "GRUBWORT",
        "snivelbag",
        "Grubwit",
    ]
    assert rows[0]["score"] > 0.5 > max(rows[1]["score"], rows[2]["score"])
    assert [(rows[i]["score"], rows[i]["spans"]) for i in range(3, 7)] == [(0, [])] * 4


def test_near_duplicate_toxic_examples_do_not_cause_false_positives(spark):
    benign_text = prose(7, language="cc")
    rows = [(make_toxic_text(seed), 1) for seed in range(40)] + [
        (prose(seed), 0) for seed in range(100, 180)
    ]
    rows += [(f"{benign_text} grubwit {'x' * i}", 1) for i in range(40)]
    tagged_df = ToxicityTagger.fit(create_examples_df(spark, rows), steps=40).tag(
        create_documents_df(spark, [benign_text])
    )
    assert collect_by_doc_id(tagged_df)[0]["spans"] == []


def test_learns_toxic_word_shared_by_two_examples(spark):
    rows = [(f"{prose(seed, 1)} Grubwort!", 1) for seed in range(2)] + [
        (prose(seed, 1), 0) for seed in range(100, 106)
    ]
    texts = [f"{prose(900, 1)} grubwort", prose(900, 1)]
    results = collect_by_doc_id(
        ToxicityTagger.fit(create_examples_df(spark, rows), steps=40).tag(
            create_documents_df(spark, texts)
        )
    )
    assert [texts[0][span["start"] : span["end"]] for span in results[0]["spans"]] == [
        "grubwort"
    ]
    assert results[0]["score"] > results[1]["score"]


def test_quality_score_matches_exact_knn_weighted_vote(spark, classifier):
    texts = [
        prose(900),
        make_low_quality_text(901),
        make_low_quality_text(902),
        f"{prose(903, 2)} {make_low_quality_text(905)[:170]}",
        None,
        "",
    ]
    rows = collect_by_doc_id(
        classifier.score(create_documents_df(spark, texts), neighbours=30)
    )
    for doc_id, text in enumerate(texts):
        cosines = (
            classifier.vectors @ classifier.embed(pa.array([text], pa.string()))[0]
        ).round(9)
        knn_mask = (cosines >= sorted(cosines)[-30]) & (cosines > 0)
        assert rows[doc_id]["score"] == pytest.approx(
            np.average(classifier.labels[knn_mask], weights=cosines[knn_mask])
        )
    assert (
        rows[0]["score"] > 0.5 > max(rows[doc_id]["score"] for doc_id in (1, 2, 4, 5))
    )


def test_vote_includes_all_tied_neighbours():
    vectors = np.array([[1.0, 0], [1, 0], [1, 0], [0, 1]])
    classifier = QualityClassifier(None, None, vectors, np.array([1.0, 0, 0, 1]))
    assert classifier.vote(
        np.array([[1.0, 0], [-1, 0]]), neighbours=1
    ).tolist() == pytest.approx([1 / 3, 1 / 2])


def test_models_fitted_on_empty_data_return_defaults(spark):
    empty_df = create_examples_df(spark, [])
    documents = create_documents_df(spark, [prose(1)])
    assert (
        collect_by_doc_id(
            LanguageIdentifier.fit(empty_df, language="label").identify(documents)
        )[0]["lang_pred"]
        == "und"
    )
    assert (
        collect_by_doc_id(ToxicityTagger.fit(empty_df).tag(documents))[0]["score"] == 0
    )
    assert (
        collect_by_doc_id(
            ToxicityTagger.fit(create_examples_df(spark, [(prose(1), 1)])).tag(
                documents
            )
        )[0]["score"]
        == 0
    )
    assert (
        collect_by_doc_id(QualityClassifier.fit(empty_df, empty_df).score(documents))[
            0
        ]["score"]
        == 0.5
    )


@pytest.mark.parametrize(
    ("model", "method"),
    [("identifier", "identify"), ("tagger", "tag"), ("classifier", "score")],
)
def test_handles_edge_case_rows_and_column_name_collisions(
    spark, request, model, method
):
    predict = getattr(request.getfixturevalue(model), method)
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, None),
        (2, prose(2, 40_000)),
        (3, "x" * 200_000),
    ]
    documents = create_documents_df(spark, rows).withColumns(
        {"Score": lit("old"), "_results": lit(7), "a.b": lit(8)}
    )
    results = predict(documents).drop("text").toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in results) == {1: 2, None: 1, 2: 1, 3: 1}
    assert all(
        0 <= row["score"] <= 1 and (row["_results"], row["a.b"]) == (7, 8)
        for row in results
    )
    first_score, second_score = (row["score"] for row in results if row["doc_id"] == 1)
    assert first_score == pytest.approx(second_score)
    assert predict(create_documents_df(spark, [])).collect() == []


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(prose(seed), int(seed % 10 == 0)) for seed in range(1500)] + [
        (prose(1), 0)
    ] * 200
    samples = [
        collect_training_sample(
            create_examples_df(spark, rows).repartition(n), 30_000, balanced=True
        )
        for n in (1, 4)
    ]
    (texts, labels), (repartitioned_texts, _) = samples
    assert texts.equals(repartitioned_texts) and len(set(texts.to_pylist())) == len(
        texts
    )
    assert (
        20_000 < sum(map(len, texts.to_pylist())) <= 31_000
        and 0.4 < labels.mean() < 0.6
    )


def test_labelled_texts_ignores_null_and_duplicate_labels(spark):
    labels_df = create_df(
        spark, [(0, 1), (0, 1), (1, None), (None, 0), (9, 0)], "doc_id long, good int"
    )
    assert list(
        map(
            tuple,
            labelled_texts(
                create_documents_df(spark, ["a", "b"]), labels_df, "good"
            ).collect(),
        )
    ) == [("a", 1)]
