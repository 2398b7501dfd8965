"""Tests that vectorised tokenisation and hashing match plain Python, and counts are corpus-wide."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.corpus import TextBlocks
from skyledger.llm.words import TokenizedTexts, ngram_hashes
from tests.llm.corpora import documents, random_text

BYTE_FRAGMENTS = [
    b"a",
    b"A",
    b"\0",
    b" ",
    b"\n",
    b"\x0b",
    b"\xc3\xa9",
    b"abcdefgh",
    b"x" * 31,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join), max_size=6
)


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None)
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    words = TokenizedTexts(texts)
    expected_words = [word for text in texts for word in text.split()]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected_words
    assert words.counts.tolist() == [len(text.split()) for text in texts]

    ngrams = [
        tuple(expected_words[i : i + n]) for i in range(len(expected_words) - n + 1)
    ]
    hashes = ngram_hashes(words.hashes(), n)[: len(ngrams)].tolist()
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_each_block_receives_global_counts_over_distinct_texts(spark):
    texts = [random_text(seed, 40, vocabulary=900) for seed in range(60)]
    rows = list(enumerate(texts + [texts[0]] * 300))

    def hash_words(block):
        return TokenizedTexts(block.texts).hashes()

    def build_word_counts(block, lookup_counts):
        words = [word.decode() for text in block.texts for word in text.split()]
        counts = lookup_counts(hash_words(block))
        return pa.table(
            {"word": words, "count": counts, "texts": [len(block.texts)] * len(words)}
        )

    blocks = TextBlocks(documents(spark, rows), block_bytes=1000)
    schema = "word string, count long, texts long"
    actual = blocks.map_with_counts(hash_words, build_word_counts, schema).collect()
    assert {row.word: row["count"] for row in actual} == Counter(
        " ".join(texts).split()
    )
    assert 15 <= blocks.count <= 20 and max(row.texts for row in actual) < 15
