from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, prose
from tests.support import collect_row_multiset
from tillhouse.llm.queries import tokenizer_file
from tillhouse.llm.token_counts import TokenCounter, count_tokens

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *"    \n\t\xa0　\x1c\x85▁́Σİ中🙂.'1\x00",
    "the",
    "It",
    "'s",
    "ing",
    "<|endoftext|>",
    "<s>",
]


@cache
def library_counter(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@cache
def counter(name):
    return TokenCounter(tokenizer_file(name), batch_bytes=40)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_chunking_preserves_token_counts(name, texts):
    assert counter(name).dropped_at_cuts is not None
    assert counter(name).count(pa.array(texts, pa.string())).tolist() == list(
        map(library_counter(name), texts)
    )


def test_chunking_is_disabled_for_tokenizer_with_multiword_tokens(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens(["kato mira"])
    tokenizer.enable_truncation(1)
    tokenizer.save(str(tmp_path / "phrases.json"))
    token_counter = TokenCounter(tmp_path / "phrases.json")
    assert token_counter.dropped_at_cuts is None
    assert token_counter.count(
        pa.array(["kato mira", None, "kato mira the"])
    ).tolist() == [1, 0, 2]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, None),
        (2, ""),
        (3, prose(2, 5_000)),
        (4, "xy" * 20_000),
    ]
    documents_df = create_documents_df(spark, rows).withColumn("n_tokens", lit("old"))
    result_df = count_tokens(documents_df, tokenizer_file(name), batch_bytes=1 << 16)
    expected = [(doc_id, library_counter(name)(text)) for doc_id, text in rows]
    assert collect_row_multiset(result_df, "doc_id", "n_tokens") == {
        row: expected.count(row) for row in expected
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), tokenizer_file(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
