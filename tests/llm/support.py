"""Synthetic corpus generators, brute-force reference implementations, and helpers for collecting results."""

import re
import zlib
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa

from tillhouse.llm.queries import PIECE_MODEL, tokenizer_file

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra", "nu", "sho", "ke", "ya", "pi", "do"],
    "bb": ["strel", "borg", "vind", "sk", "øy", "hav", "ning", "lø", "fj", "el"],
    "cc": ["ção", "lhe", "qui", "zé", "ou", "gem", "ã", "bre", "xi", "ux"],
}


def words(rng, count, language="aa"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def sentences(rng, count, language="aa"):
    return [
        " ".join(words(rng, rng.randint(7, 10), language)).capitalize() + "."
        for _ in range(count)
    ]


def prose(seed, count=6, language="aa"):
    return " ".join(sentences(Random(seed), count, language))


def create_documents_df(spark, texts):
    """Create a three-partition DataFrame from ``(doc_id, text)`` pairs or from plain texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_id long, text string")


def create_df(spark, rows, schema):
    empty_df = spark.createDataFrame([], schema)
    if not rows:
        return empty_df
    table = pa.table(list(map(list, zip(*rows))), names=empty_df.columns)
    return spark.createDataFrame(table, empty_df.schema).repartition(3)


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def plain_words(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ]


def split_sentences(text, rule):
    """Yield the sentences of a Latin-script text, lowercased with whitespace removed. Run-on sentences are split."""
    for line in (
        re.sub(r"([.!?](?:[^\w\s]|_)*)\s", "\\1\n", text.lower())
        .replace("\r", "\n")
        .split("\n")
    ):
        tokens = line.split()
        lengths, boundaries = list(map(len, tokens)), {0, len(tokens)}
        if len(tokens) > rule.run_on_words:
            boundaries |= {
                i + 1
                for i, length in enumerate(lengths)
                if length == max(lengths[max(i - 3, 0) : i + 4])
            }
        yield from (
            "".join(tokens[start:stop]) for start, stop in pairwise(sorted(boundaries))
        )


def get_sentence_spans(document, rule):
    """Return the shortest spans that start or end at each sentence and meet the rule's length thresholds."""
    offsets = list(
        accumulate((len(sentence.replace(" ", "")) for sentence in document), initial=0)
    )

    def meets_min_length(start, stop):
        num_chars = offsets[stop] - offsets[start]
        return num_chars >= rule.long_chars or (
            stop - start >= rule.sentences and num_chars >= rule.min_chars
        )

    spans = [
        (start, stop)
        for stop in range(len(document) + 1)
        for start in range(stop)
        if meets_min_length(start, stop)
    ]
    return sorted(
        span
        for span in spans
        if not (
            meets_min_length(span[0] + 1, span[1])
            and meets_min_length(span[0], span[1] - 1)
        )
    )


def reference_span_dedup(documents, rule):
    """Yield each document's sentences, excluding those covered by a previously seen span."""
    seen = set()
    for document in documents:
        removed_indices = set()
        for start, stop in get_sentence_spans(document, rule):
            if (span := tuple(document[start:stop])) in seen:
                removed_indices.update(range(start, stop))
            seen.add(span)
        yield [
            sentence for i, sentence in enumerate(document) if i not in removed_indices
        ]


def get_piece_model_path():
    return tokenizer_file(PIECE_MODEL)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(str(Path(data_dir) / "documents.parquet")).create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
