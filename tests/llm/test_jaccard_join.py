"""Test that the filtered Jaccard join finds the same pairs and connected components as brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest

from skyledger.llm.jaccard_join import JaccardJoin, Similarity
from tests.comparing import to_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)


def shingles(text, size):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_jaccard_join(rows, similarity):
    """Return similar pairs of distinct texts, keyed by minimum doc ID, and each row's component."""
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for text, doc_id in min_id_by_text.items()
    }
    pairs, components = {}, {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left] | shingle_sets[right])
        if (
            intersection_size
            and 100 * intersection_size >= similarity.min_percent * union_size
        ):
            pairs[left, right] = intersection_size / union_size
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    id_mapping = [(doc_id, min_id_by_text[text]) for doc_id, text in rows]
    return pairs, sorted(
        (doc_id, len(shingle_sets[min_id]), min(components[min_id]))
        for doc_id, min_id in id_mapping
    )


def make_near_duplicates(seed):
    """Generate near-duplicates by chaining small edits, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        random_text((seed, n), rng.randrange(2, 150), rng.choice([3, 500]))
        for n in range(12)
    ]
    for _ in range(250):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words))
            replacement = rng.choices(["the", "W1", "x"], k=rng.randint(1, 2))
            words[start : start + rng.randrange(3)] = replacement
        texts.append(" ".join(words[: len(words) - rng.randrange(len(words) // 4 + 1)]))
    texts += [texts[20]] * 80
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 90)], ids=str)
def test_pairs_and_components_match_brute_force(spark, similarity):
    rows = make_near_duplicates(similarity.min_percent)
    expected_pairs, expected_components = brute_force_jaccard_join(rows, similarity)
    join = JaccardJoin(
        documents(spark, rows), similarity, holders_per_tile=4, block_bytes=8000
    )
    assert len(expected_pairs) > 20
    assert sorted(to_tuples(join.pairs())) == sorted(
        (*pair, value) for pair, value in expected_pairs.items()
    )
    assert sorted(to_tuples(join.components())) == expected_components


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = ["a b c d e f g h", "A b c\nd e f g", "k l m n o p q", "k l m n o p"]
    texts += ["x y", "X\tY", "É", "é"]
    components_df = JaccardJoin(documents(spark, list(enumerate(texts)))).components()
    assert [row[1:] for row in sorted(to_tuples(components_df))] == [
        (4, 0),
        (3, 0),
        (3, 2),
        (2, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 7),
    ]


def test_link_counts_are_per_row_and_not_transitive(spark):
    texts = [
        random_text(1, 104),
        random_text(1, 104),
        random_text(1, 84),
        random_text(1, 68),
        "alone",
        None,
    ]
    counts_df = JaccardJoin(documents(spark, list(enumerate(texts)))).link_counts()
    assert sorted(to_tuples(counts_df)) == [
        (0, 0, 2),
        (1, 0, 2),
        (2, 2, 3),
        (3, 3, 1),
        (4, 4, 0),
        (5, None, 0),
    ]


def test_large_near_duplicate_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    words = random_text("base", 200).split()
    candidate_counts = []
    original_verify = JaccardJoin._verified
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(600)
    ]

    def count_and_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components_df = JaccardJoin(documents(spark, list(enumerate(texts)))).components()
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(candidate_counts) < 5 * len(texts)


def test_handles_edge_case_rows_with_broadcast_disabled(unbroadcast):
    rows = [
        *edge_case_rows(),
        (None, random_text("twice", 31)),
        (8, random_text("long", 110_000)),
    ]
    join = JaccardJoin(
        with_conflicting_columns(
            documents(unbroadcast, rows), "component", "component_id"
        )
    )
    assert Counter(to_tuples(join.components())) == Counter(
        [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 119_996, 4), (8, 109_996, 4), (-6, 1, -6)]
        + [(None, 26, None), (None, 0, None), (None, 27, 5), *[(5, 26, 5)] * 3]
    )
    deduplicated_rows = join.deduplicated().collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated_rows) == Counter(
        set(edge_case_rows())
    )
    assert all(
        row[name] == "mine"
        for row in deduplicated_rows
        for name in (*CONFLICTING_COLUMNS, "component")
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.deduplicated().collect() == []
