"""Tests for per-word tokenization and byte-level BPE against reference libraries on full texts."""

from array import array

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightmart.llm import bpe
from flightmart.llm.tokenizing import JsonTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import final_plan, sort_rows, collect_sorted

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab AZ'stl.,^1\n\t\r\x1c\x85  é́Σİß—日😀", max_size=30
)


def packed(ids):
    return array("I", ids).tobytes()


def reference_bpe(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: packed(encoding.encode_ordinary(text or ""))


def assert_encodings_match(
    encoder, reference_encode, text_strategy=EDGE_CASE_TEXT_STRATEGY
):
    @settings(max_examples=150, deadline=None)
    @given(st.lists(text_strategy, max_size=12))
    def check_batch(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference_encode, texts)
        )

    check_batch()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    encoder = JsonTokenizer(resolve_tokenizer_path(name))
    assert encoder.splits_at_words
    assert_encodings_match(
        encoder,
        lambda text: packed(
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        ),
        EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS),
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_backtracking_bpe_matches_tiktoken(name):
    ranks = bpe.read_ranks(resolve_tokenizer_path(name))
    assert_encodings_match(bpe.BytePairEncoder(ranks), reference_bpe(ranks))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", max_size=25), max_size=10),
)
def test_handles_arbitrary_rank_order_and_unreachable_tokens(tokens, texts):
    vocabulary = [bytes([code]) for code in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoded = bpe.BytePairEncoder(ranks).encode_texts(texts)
    assert list(map(packed, encoded)) == list(map(reference_bpe(ranks), texts))


def test_pattern_spanning_words_falls_back_to_full_text_encoding(ranks):
    encoder = bpe.BytePairEncoder(ranks, r"[\s\S]{1,5}")
    assert not encoder.splits_at_words
    assert_encodings_match(encoder, reference_bpe(ranks, r"[\s\S]{1,5}"))


def test_word_cache_eviction_does_not_change_results(ranks, monkeypatch):
    monkeypatch.setattr("flightmart.llm.tokenizing.REMEMBERED_WORDS", 10)
    encoder = bpe.BytePairEncoder(ranks)
    reference_encode = reference_bpe(ranks)
    for text in (generate_text(seed, 100) for seed in (1, 2, 1)):
        assert encoder.encode(pa.array([text])).to_pylist() == [reference_encode(text)]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairEncoder({b"a": 0})


def encode_then_decode(table, ranks):
    return bpe.decode(bpe.encode(table, ranks), ranks)


@pytest.mark.parametrize("round_trip", [encode_then_decode, bpe.encode_and_decode])
def test_round_trip_preserves_edge_case_and_long_texts(spark, ranks, round_trip):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000), "ab" * 10_000]),
        (3, "one"),
        (None, "no id"),
    ]
    df = with_clashing_columns(documents(spark, rows), "ids", "decoded")
    result_df = round_trip(df, ranks)
    reference_encode = reference_bpe(ranks)
    assert collect_sorted(result_df, "doc_id", "ids", "decoded") == sort_rows(
        (doc_id, reference_encode(text), (text or "").encode()) for doc_id, text in rows
    )
    assert round_trip(documents(spark, []), ranks).collect() == []


def test_round_trip_uses_single_python_udf(spark, ranks):
    plan = final_plan(bpe.encode_and_decode(documents(spark, [(1, "one")]), ranks))
    assert (plan.count("ArrowEvalPython"), plan.count("round_trip(")) == (1, 1)
