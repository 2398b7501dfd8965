"""Tests for patience alignment and line-level deduplication."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.line_dedup import MIN_BLOCK_BYTES, remove_common_blocks
from skyledger.llm.patience import align
from tests.llm.corpora import (
    assert_passed_through,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)


def make_text(pattern):
    """Build text with a long line per letter, a short line per digit and a blank line per space."""
    return "\n".join(
        random_text(char, 8) if char.isalpha() else char for char in pattern
    )


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_is_increasing_with_no_common_items_in_gaps(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    boundaries = [(-1, -1), *pairs, (len(left), len(right))]
    for start, end in zip(boundaries, boundaries[1:]):
        assert start[0] < end[0] and start[1] < end[1]
        assert not set(left[start[0] + 1 : end[0]]) & set(right[start[1] + 1 : end[1]])


def test_alignment_prefers_unique_items_over_longer_repeated_run():
    assert align("uxxx", "xxxu") == [(0, 3)]
    assert align("xyxy", "xyxy") == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_removes_aligned_and_moved_blocks_from_later_document(spark):
    cases = {
        1: ("ab1cd2", "ab1cd2"),
        2: ("eb 1 cf2", "ef2"),
        3: ("gg1", "gg1"),
        4: ("fhab", "h"),
        5: ("dabi", "i"),
        6: ("gg1", ""),
    }
    rows = [(doc_id, make_text(before)) for doc_id, (before, _) in cases.items()]
    actual = remove_common_blocks(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        make_text(after) for _, after in cases.values()
    ]
    assert [row.n_removed_lines for row in actual] == [0, 3, 0, 3, 3, 3]
    assert actual[3].common_blocks == [(0, 1, 2), (2, 4, 1), (3, 4, 2)]


@pytest.mark.parametrize("rare_holders", [3, 1000])
def test_keeps_consistently_ordered_lines_once_at_any_document_frequency(
    spark, rare_holders
):
    rng = random.Random(1)
    seeds_by_doc = [
        sorted({*rng.sample(range(400), 6), *range(50, 50 + n % 4)}) for n in range(200)
    ]
    rows = [
        (n, "\r\n".join(random_text(seed, 8) for seed in seeds))
        for n, seeds in enumerate(seeds_by_doc)
    ]
    result_df = remove_common_blocks(documents(spark, rows), rare_holders=rare_holders)
    seen = set()
    for row, seeds in zip(
        result_df.orderBy("doc_id").collect(), seeds_by_doc, strict=True
    ):
        assert row.text.splitlines() == [
            random_text(seed, 8) for seed in seeds if seed not in seen
        ]
        seen.update(seeds)


def test_removes_entire_block_with_short_lines_at_high_document_frequency(spark):
    rows = [(0, make_text("1")), (1, "first half"), (2, "second half")]
    rows += [
        (n, f"{make_text('a1')}\nown {n}\nfirst half\nsecond half")
        for n in range(3, 73)
    ]
    actual = remove_common_blocks(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        text if n < 4 else f"own {n}" for n, text in rows
    ]


def test_block_removal_matches_brute_force(spark):
    rng = random.Random(1)
    line_pool = [
        *(random_text(n, 8) for n in range(6)),
        *(f"line {n}" for n in range(6)),
        *"11122",
    ]
    texts = [rng.sample(line_pool, rng.randrange(1, 12)) for _ in range(300)]
    seen, expected = set(), []
    for lines in texts:
        spans = [
            range(start, end) for end in range(len(lines) + 1) for start in range(end)
        ]
        blocks = {span: tuple(lines[i] for i in span) for span in spans}
        duplicate_indices = {
            i for span, block in blocks.items() if block in seen for i in span
        }
        expected.append(
            [line for i, line in enumerate(lines) if i not in duplicate_indices]
        )
        seen.update(
            block for block in blocks.values() if len("".join(block)) >= MIN_BLOCK_BYTES
        )

    input_df = documents(spark, list(enumerate(map("\n".join, texts))))
    for rare_threshold in (3, 1000):
        result_df = remove_common_blocks(input_df, rare_holders=rare_threshold).orderBy(
            "doc_id"
        )
        assert [row.text.splitlines() for row in result_df.collect()] == expected


def test_blocks_with_repeated_lines_are_independent_of_fetch_strategy(unbroadcast):
    rng = random.Random(1)
    rows = [
        (n, make_text(rng.choices("aaabbcdefghi1123", k=1 + n % 17)))
        for n in range(200)
    ]
    for n, text in rows[::2]:
        padding = "\n".join(f"own line {n}.{i}" for i in range(100))
        rows[n] = (n, text.replace(make_text("b"), padding))
    input_df = documents(unbroadcast, rows)
    by_line, by_document = (
        remove_common_blocks(input_df, rare_holders=rare_threshold)
        .orderBy("doc_id")
        .collect()
        for rare_threshold in (3, 1000)
    )
    assert by_line == by_document


def test_removes_all_lines_copied_from_thousands_of_documents(spark):
    lines = [random_text(n, 8) for n in range(8000)]
    rows = [*enumerate(lines), (9000, "\n".join(["own", *reversed(lines)]))]
    (row,) = (
        remove_common_blocks(documents(spark, rows))
        .filter("size(common_blocks) > 0")
        .collect()
    )
    assert (row.doc_id, row.text, row.n_removed_lines) == (9000, "own", 8000)


def test_handles_edge_cases_without_broadcast_joins(unbroadcast):
    long_text = "\n".join(f"line {n % 9000}" for n in range(20_000))
    rows = [
        *edge_case_rows(),
        (None, random_text("twice", 30)),
        (10, long_text),
        (11, f"own\n{long_text}"),
    ]
    input_df = with_conflicting_columns(documents(unbroadcast, rows), "common_blocks")
    actual = remove_common_blocks(input_df).collect()
    assert_passed_through(actual, rows)
    changed = {(row.doc_id, row.text) for row in actual if row.common_blocks}
    assert changed == {(None, ""), (11, "own")}
    assert {(row.doc_id, row.text) for row in actual} > set(edge_case_rows())


def test_handles_empty_input(spark):
    assert remove_common_blocks(documents(spark, [])).collect() == []
