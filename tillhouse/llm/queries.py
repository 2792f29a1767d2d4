"""Predefined jobs over a directory of corpus tables. Each takes ``(spark, data_dir)`` and processes its whole table.

The tables are ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Jobs that train a model exclude one fold of the documents from
training and flag it as ``held_out``, so that accuracy can be evaluated directly on the job's output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, size, zeroifnull

from tillhouse.llm.decontamination import find_benchmark_leaks
from tillhouse.llm.katz import KatzModel
from tillhouse.llm.language import LanguageIdentifier
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.quality import QualityClassifier
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.sampling import labelled_texts
from tillhouse.llm.segmentation import sample_segmentations
from tillhouse.llm.sketches import SimilarityRule
from tillhouse.llm.tasks import text_column
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import ToxicityTagger
from tillhouse.operators.joins import estimated_bytes

CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Spark does not split a scan into partitions smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for the scan to use all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(cores)
        if estimated_bytes(documents) < cores * _MIN_SPLIT_BYTES
        else documents
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and per-language segments, training on 75% of the documents."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(folds=4, fold=2)
    )
    predictions = LanguageIdentifier.fit(documents.filter("NOT held_out")).identify(
        documents
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "segments")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic spans, training on 80% of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=5, fold=0)
    tagger = ToxicityTagger.fit(
        _load_training_examples(spark, data_dir, "toxic", held_out)
    )
    return tagger.tag(documents).select(
        "doc_id", held_out, "score", _predicted_label(), "spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training on two thirds of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=3, fold=1)
    classifier = QualityClassifier.fit(
        _load_training_examples(spark, data_dir, "quality", held_out), corpus=documents
    )
    return classifier.score(documents).select(
        "doc_id", held_out, "score", _predicted_label()
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_bytes = (
        zeroifnull(octet_length(text_column("text"))).cast("long").alias("n_bytes")
    )
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed ranges."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.8."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityRule(shingle_words=4, threshold=0.8)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark passages, and report each match and its location."""
    flagged = find_benchmark_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", size("matches").alias("n_matches"), "matches"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under Katz backoff and unigram models trained on 90% of the corpus."""
    documents = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=10, fold=0)
    model = KatzModel.fit(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    base_score = col("unigram_score")
    return model.score(documents).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        base_score.alias("base_score"),
        "score",
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct subword segmentations of each document as piece IDs, and flag whether they decode losslessly."""
    encoded = sample_segmentations(
        read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select("doc_id", "samples", "lossless")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product, using every 20th ``vec_id`` as a query."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, queries=embeddings.filter("vec_id % 20 = 0"), k=20
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return a boolean column flagging documents in the given fold. Documents with a null ID belong to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return labelled_texts(documents, labels.filter(~held_out), label_col)


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")
