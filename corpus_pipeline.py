"""Five-stage pipeline from raw documents to training token IDs. Each stage is checkpointed before the next reads it.

A stage takes ``(spark, documents, data_dir)``. All but the last preserve their input columns, regardless of column
names. Empty input produces empty output, and rows with null text are dropped in the first stage.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillhouse.llm.decontamination import find_benchmark_leaks
from tillhouse.llm.language import LanguageIdentifier
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    read_documents,
    tokenizer_file,
)
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.segmentation import sample_segmentations
from tillhouse.sources.scratch import run_and_checkpoint, release_checkpoints

# Low enough for an even mix of two languages to pass.
MIN_LANGUAGE_SHARE = 0.4

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def keep_identified(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters and, if ``lang`` has training labels, those with no dominant language."""

    def filter_by_language(df: DataFrame) -> DataFrame:
        return (
            LanguageIdentifier.fit(df)
            .identify(df)
            .filter(col("score") >= MIN_LANGUAGE_SHARE)
        )

    return _run_preserving_columns(documents, filter_by_language)


def keep_one_of_each_group(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(documents)


def cut_repeated_passages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen spans, update ``n_chars``, and drop documents that become empty."""

    def deduplicate_spans(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeated_spans(df).filter(
            "n_removed = 0 OR n_removed < n_sentences"
        )
        if "n_chars" not in df.columns:
            return deduped_df
        return deduped_df.withColumn(
            "n_chars",
            when(col("n_removed") > 0, length("text")).otherwise(col("n_chars")),
        )

    return _run_preserving_columns(documents, deduplicate_spans)


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return _run_preserving_columns(
        documents,
        lambda df: find_benchmark_leaks(df, benchmark_df).filter("NOT contaminated"),
    )


def encode_pieces(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Add each document's sampled segmentations and a flag for whether they decode back to the original text."""
    return sample_segmentations(documents, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is checkpointed as Parquet and released once consumed."""
    documents = read_documents(spark, data_dir)
    for _, stage in STAGES:
        input_df = documents
        documents = run_and_checkpoint(spark, partial(stage, spark, input_df, data_dir))
        release_checkpoints(input_df)
    return documents


def _run_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with passthrough columns aliased to avoid collisions, and return only the input columns."""
    aliases = [
        name if name in _OPERATOR_INPUT_COLUMNS else f"carried_{i}"
        for i, name in enumerate(documents.columns)
    ]
    return transform(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)
