"""Deterministic, size-bounded sampling of labelled texts for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.functions.columns import quoted
from tillhouse.llm.tasks import text_column

_HASH_BUCKETS = 1 << 40
_ROW_BYTES = 64
_MIN_SAMPLE_ROWS = 32


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    key: str = "doc_id",
    text: str = "text",
    max_labels: int = 50_000,
) -> DataFrame:
    """Join documents to their labels on ``key`` and return the ``text`` and ``label`` columns.

    At most ``max_labels`` label rows are used, selected by key hash, so they can be broadcast to avoid shuffling the
    corpus. Null labels are dropped and duplicate label rows count once.
    """
    distinct_labels = (
        labels.select(col(quoted(key)).alias("key"), col(quoted(label)).alias("label"))
        .dropna()
        .distinct()
    )
    sampled_labels = distinct_labels.orderBy(xxhash64("key"), "key", "label").limit(
        max_labels
    )
    texts = documents.select(
        col(quoted(key)).alias("key"), text_column(text).alias("text")
    )
    return texts.join(broadcast(sampled_labels), "key").select("text", "label")


def binary_examples(df: DataFrame, text: str, label: str) -> DataFrame:
    """Select ``text`` and a boolean ``label`` that is true for 1 and false otherwise. Null labels stay null."""
    return df.select(
        text_column(text).alias("text"),
        (col(quoted(label)).cast("long") == 1).alias("label"),
    )


def collect_training_sample(
    examples: DataFrame, sample_bytes: int, balanced: bool
) -> tuple[pa.Array, np.ndarray]:
    """Collect a stratified sample of distinct ``text`` and ``label`` pairs, selected by text hash.

    Texts are never truncated, so the sample can exceed ``sample_bytes`` by at most one text per label. The byte budget
    is split equally between labels if ``balanced``, and proportionally otherwise. Rows with a null label are dropped.
    """
    df = examples.filter("label IS NOT NULL").select(
        "label", coalesce("text", lit("")).alias("text")
    )
    df = df.withColumns(
        {
            "size": octet_length("text") + _ROW_BYTES,
            "draw": pmod(xxhash64("text"), _HASH_BUCKETS),
        }
    )
    label_stats = df.groupBy("label").agg(F.sum("size"), F.count("*")).collect()
    if not label_stats:
        return pa.array([], pa.string()), np.array([], np.int64)

    total_bytes = sum(size for _, size, _ in label_stats)
    quotas = []
    for label, size, count in label_stats:
        quota = sample_bytes * (
            1 / len(label_stats) if balanced else size / total_bytes
        )
        rate = max(2 * quota / size, _MIN_SAMPLE_ROWS / count)
        quotas += [
            lit(label),
            struct(lit(quota).alias("size"), lit(rate * _HASH_BUCKETS).alias("draw")),
        ]
    quota = create_map(*quotas)[col("label")]

    # Downsample to about twice the quota first, so the window that enforces the limit processes few rows.
    candidates = df.filter(col("draw") < quota["draw"]).distinct()
    oversized_last_window = Window.partitionBy("label").orderBy(
        col("size") > quota["size"] / 16, "draw", "text"
    )
    preceding_bytes = F.sum("size").over(oversized_last_window) - col("size")
    sample = (
        candidates.withColumn("fits", preceding_bytes < quota["size"])
        .filter("fits")
        .select("draw", "label", "text")
        .toArrow()
    )
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
