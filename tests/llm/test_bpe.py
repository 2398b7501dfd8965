"""Test that BPE encoding matches tiktoken on full texts and decoding restores the original bytes."""

import base64

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import bpe
from skyledger.session import create_small_df
from tests.llm.corpora import (
    assert_passed_through,
    edge_case_rows,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def plain():
    lines = map(bytes.split, bpe.default_rank_file().read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.text(" \n\t \x1c'stlre1.!é漢。", max_size=40), st.integers(1, 5))
@settings(max_examples=500, deadline=None)
def test_chunking_preserves_pretokenization(text, chunk_chars):
    chunks = list(bpe.split_at_safe_boundaries(text, chunk_chars))
    pretokens = [
        pretoken
        for chunk in chunks
        for pretoken in regex.findall(bpe.SPLIT_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(bpe.SPLIT_PATTERN, text)


def test_splits_text_without_spaces():
    assert max(map(len, bpe.split_at_safe_boundaries("漢字です。" * 100, 20))) <= 25


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, plain):
    rows = [
        *edge_case_rows(),
        (7, "it's  <|endoftext|>\n\n we'll 12,5 漢字。   x " * 9),
    ]
    input_df = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    decoded_df = bpe.decode_tokens(bpe.encode_texts(input_df, chunk_chars=7))
    for result in (decoded_df.collect(), bpe.round_trip(input_df).collect()):
        assert_passed_through(result, rows)
        for row in result:
            assert row.token_ids == plain.encode_ordinary(row.text or "")
            assert row.decoded == (row.text or "").encode()


def test_long_texts_without_safe_boundaries_round_trip(spark, plain):
    texts = [" " * 1_100_000 + "x", "é1" * 70_000]
    result = bpe.round_trip(documents(spark, list(enumerate(texts)))).collect()
    assert all(row.decoded == row.text.encode() for row in result)
    assert max(result).token_ids == plain.encode_ordinary(texts[1])


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, plain):
    partial_char_ids = plain.encode_ordinary("🛰")[:1]
    token_id_lists = [partial_char_ids, [], None, [1, None], [-1], [10**6]]
    result = bpe.decode_tokens(
        create_small_df(spark, zip(token_id_lists), "token_ids array<int>")
    ).collect()
    assert [row.decoded for row in result] == [b"\xf0\x9f", b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(documents(spark, [])).collect() == []
