"""Validate the built-in queries on the sample tables against SQL, brute-force results or held-out labels."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.conftest import get_test_data_path
from tests.llm.support import reference_span_dedup, run_sql, split_sentences
from tests.support import assert_same_table
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.repeated_spans import SpanRule


def table(data_dir, name):
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    actual = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS))


def test_backoff_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    actual = queries.language_model_scores(spark, sample_dir).toArrow()
    assert_same_table(
        actual.drop_columns("score"), run_sql(sample_dir, queries_sql.UNIGRAM_SCORES)
    )
    held_out_pdf = actual.to_pandas().query("held_out")
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


def test_language_identification_accuracy_on_held_out_documents(spark, sample_dir):
    pdf = (
        queries.document_languages(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(table(sample_dir, "documents"))
    )
    assert (
        0.2 < pdf.held_out.mean() < 0.3
        and (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_per_class_recall_on_held_out_documents(spark, job, label):
    data_dir = get_test_data_path("sf0.1")
    pdf = (
        job(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(table(data_dir, "labels"))
        .query("held_out")
    )
    assert (pdf.predicted == pdf[label]).groupby(pdf[label]).mean().min() > 0.9


def test_token_counts_match_reference_tokenizer(spark, sample_dir):
    pdf = (
        queries.token_counts(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.COUNTING_TOKENIZER))
    assert list(pdf.n_tokens) == list(
        map(len, tokenizer.encode_batch(list(pdf.text), add_special_tokens=False))
    )
    assert list(pdf.n_bytes) == [len(text.encode()) for text in pdf.text]
    assert pdf.over_limit.equals(pdf.n_tokens > 2048) and pdf.over_limit.any()


def test_flags_benchmark_contamination_with_few_false_positives(spark, sample_dir):
    pdf = (
        queries.benchmark_leaks(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(table(sample_dir, "documents"))
    )
    benchmark_items = list(table(sample_dir, "benchmark").text)
    contains_item = pdf.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert (
        contains_item.any()
        and pdf.contaminated[contains_item].all()
        and pdf.contaminated[~contains_item].mean() < 0.005
    )


def test_deduplicated_passages_match_sequential_reference(spark, sample_dir):
    texts = table(sample_dir, "documents").sort_values("doc_id").text
    rule = SpanRule()
    expected = [
        "".join(retained)
        for retained in reference_span_dedup(
            (list(split_sentences(text, rule)) for text in texts), rule
        )
    ]
    actual = (
        queries.deduplicated_passages(spark, sample_dir)
        .toArrow()
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert ["".join(text.lower().split()) for text in actual] == expected


def test_sampled_segmentations_are_lossless(spark, sample_dir):
    result_df = queries.sampled_segmentations(spark, sample_dir)
    assert result_df.where("lossless").count() == len(table(sample_dir, "documents"))


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, sample_dir):
    pdf = queries.embedding_neighbours(spark, sample_dir).toPandas()
    embeddings = table(sample_dir, "embeddings").set_index("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    dot_products = pd.DataFrame(vectors @ vectors.T, embeddings.index, embeddings.index)
    query_ids = [query_id for query_id in embeddings.index if query_id % 20 == 0]
    exact_pairs = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in dot_products[query_id].drop(query_id).nlargest(20).index
    }
    assert len(pdf) == len(exact_pairs) and len(
        exact_pairs & set(zip(pdf.query_id, pdf.vec_id))
    ) >= 0.9 * len(exact_pairs)
    assert list(pdf.score) == pytest.approx(
        [dot_products.at[pair] for pair in zip(pdf.query_id, pdf.vec_id)]
    )
