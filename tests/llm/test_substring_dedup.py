"""Tests that seed-and-extend deduplication matches a brute-force comparison of all word windows."""

import random

import pytest

from skyledger.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.corpora import (
    assert_passed_through,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window_size):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        words, duplicate_indices = text.split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
    return deduplicated


def generate_overlapping_texts(seed):
    """Generate ``(doc_id, text)`` rows with overlapping content.

    Includes shared substrings, periodic runs, low-cardinality vocabulary, a high-frequency
    passage and exact duplicates.
    """
    rng = random.Random(seed)
    frequent_passage = random_text("hot", 45).split()
    texts = [random_text(seed, 200).split()]
    for i in range(150):
        words = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(
                [frequent_passage, rng.choice(texts), ["a"] * 50, ["a", "b", "c"] * 20]
            )
            start = rng.randrange(len(source))
            words += source[start : start + rng.randrange(1, 60)]
            vocab_size = rng.choice([2, 999])
            words += random_text(
                (seed, i, start), rng.randrange(25), vocab_size
            ).split()
        texts.append(words)
    texts += [texts[3]] * 60 + [texts[9]]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(("size", "crowded"), [(20, 8), (7, 10_000), (1, 1)])
def test_remove_repeats_matches_brute_force(spark, size, crowded):
    rows = generate_overlapping_texts(size)
    actual = remove_repeats(
        documents(spark, rows), size, crowded_anchor=crowded, block_bytes=6000
    )
    expected = brute_force_dedup(rows, size)
    words = {doc_id: text.split() for doc_id, text in rows}
    actual = actual.collect()
    assert {row.doc_id: row.text.split() for row in actual} == expected
    for row in actual:
        assert (
            row.n_words
            == len(words[row.doc_id])
            == row.n_removed + len(expected[row.doc_id])
        )
        for start, end, source_id, source_start in row.repeats:
            assert end - start >= size and (source_id, source_start) < (
                row.doc_id,
                start,
            )
            assert (
                words[row.doc_id][start:end]
                == words[source_id][source_start:][: end - start]
            )


def test_finds_maximal_repeat_and_ignores_matches_below_min_length(spark):
    passage = random_text("passage", 300)
    short_passage = random_text("short", 19)
    rows = [
        (1, f"a b {passage} c {short_passage}"),
        (2, f" x\n\n{passage}\ny  {short_passage}\n"),
    ]
    first, second = remove_repeats(documents(spark, rows)).orderBy("doc_id").collect()
    assert (first.text, first.repeats) == (rows[0][1], [])
    assert (second.text, second.repeats) == (
        f" x\n\ny  {short_passage}\n",
        [(1, 301, 1, 2)],
    )


def test_periodic_text_yields_one_self_overlapping_repeat(spark):
    rows = [(1, "go " * 5000), (2, f"{random_text('period', 30)} " * 100)]
    actual = find_repeats(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.repeats for row in actual] == [[(1, 5000, 1, 0)], [(30, 3000, 2, 0)]]


def test_handles_edge_cases_without_broadcast_joins(unbroadcast):
    rows = [*edge_case_rows(), (None, random_text("twice", 30))]
    input_df = with_conflicting_columns(
        documents(unbroadcast, rows), "repeats", "n_words"
    )
    actual = remove_repeats(input_df).collect()
    assert_passed_through(actual, rows)
    changed = [(row.doc_id, row.text, row.n_removed) for row in actual if row.repeats]
    assert changed == [(None, "", 30)]
    assert {(row.doc_id, row.text) for row in actual if not row.repeats} == set(
        edge_case_rows()
    )


def test_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
