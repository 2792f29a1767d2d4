import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import collect_by_doc_id, create_df, prose
from tests.support import collect_row_multiset

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE, ITEM = prose(500, 7), prose(501, 3)
CLEAN_TEXTS = {
    doc_id: prose(doc_id, 9, "aa" if doc_id % 2 else "bb") for doc_id in range(20)
}
DIRTY_TEXTS = {
    20: None,
    21: "",
    22: "12 + 34",
    23: CLEAN_TEXTS[1],
    24: CLEAN_TEXTS[3] + " Extra.",
    25: f"{prose(25)} {PASSAGE}",
    26: f"{PASSAGE} {prose(26)}",
    27: PASSAGE,
    28: f"{prose(28)} {ITEM.upper()}",
    29: prose(29, 10_000),
}
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "kept",
    "n_removed",
    "contaminated",
    "_rank",
    "_key_hash",
    "carried_0",
)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    create_df(spark, [(1, ITEM), (2, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_cleans_corpus_and_removes_intermediate_outputs(
    spark, corpus_dir, scratch_dir
):
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else "bb", "web", len(text))
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    rows += [
        rows[0],
        (None, prose(30), None, None, None),
        *((doc_id, text, None, None, None) for doc_id, text in DIRTY_TEXTS.items()),
    ]
    documents_df = create_df(spark, rows, SCHEMA).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")

    result_df = corpus_pipeline.run(spark, corpus_dir)
    rows_by_id = collect_by_doc_id(result_df)
    assert result_df.columns == [
        *documents_df.columns,
        "samples",
        "lossless",
    ] and result_df.count() == len(rows_by_id)
    expected_texts = {
        **CLEAN_TEXTS,
        None: prose(30),
        25: DIRTY_TEXTS[25],
        26: prose(26),
        29: DIRTY_TEXTS[29],
    }
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == expected_texts
    assert (rows_by_id[26]["n_chars"], rows_by_id[25]["n_chars"]) == (
        len(prose(26)),
        None,
    )
    assert collect_row_multiset(result_df, "lossless", *CONFLICTING_COLUMNS) == {
        (True, *CONFLICTING_COLUMNS): len(rows_by_id)
    }
    assert len(list(scratch_dir.glob("*/_SUCCESS"))) == 1


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_and_all_null_input(spark, corpus_dir, stage):
    empty_df = create_df(spark, [], SCHEMA)
    result_df = stage(spark, empty_df, corpus_dir)
    assert result_df.collect() == [] and result_df.dtypes[:5] == empty_df.dtypes
    output_rows = stage(
        spark, create_df(spark, [(None,) * 5], SCHEMA), corpus_dir
    ).collect()
    assert len(output_rows) == (stage is not corpus_pipeline.keep_identified)


def test_language_filter_without_labels_drops_only_documents_with_no_letters(
    spark, corpus_dir
):
    documents_df = create_df(
        spark, [(1, prose(1), None, None, None), (2, "42", None, None, None)], SCHEMA
    )
    assert collect_row_multiset(
        corpus_pipeline.keep_identified(spark, documents_df, corpus_dir), "doc_id"
    ) == {(1,): 1}
