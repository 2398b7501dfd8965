"""Test license notices, SPDX tags and SPDX expressions. The notices are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import license_expressions as terms
from skyledger.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_passed_through,
    edge_case_rows,
    documents,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("A OR B AND C", "a b c and or"),
        ("(A or B) and C", "a b or c and"),
        ("A AND B WITH E OR C", "a b e with and c or"),
        ("A OR B OR C", "a b or c or"),
        ("((GPL-2.0+)) */", "gpl-2.0+"),
        ("MIT. And so on", "mit"),
        ("MIT) for this file", "mit"),
    ],
)
def test_to_postfix_respects_operator_precedence(expression, postfix):
    assert terms.to_postfix(expression) == postfix.split()


@pytest.mark.parametrize(
    "text", ["", "OR MIT", "MIT AND", "(MIT", "()", "(MIT OR ISC) WITH x"]
)
def test_malformed_expressions_evaluate_to_none(text):
    assert terms.evaluate(text) is None


def test_license_exception_weakens_copyleft_and_is_not_listed_as_license():
    result = terms.evaluate(
        "GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause"
    )
    assert result == ({"gpl-2", "bsd-3-clause"}, terms.WEAK_COPYLEFT)


def combined(operands):
    def apply_operator(left, operator, right):
        select_restriction = min if operator == "OR" else max
        return f"({left[0]} {operator} {right[0]})", select_restriction(
            left[1], right[1]
        )

    return st.builds(apply_operator, operands, st.sampled_from(["AND", "OR"]), operands)


LICENCES = {
    "CC0-1.0": terms.PUBLIC_DOMAIN,
    "MIT": terms.PERMISSIVE,
    "GPL-3.0-or-later": terms.COPYLEFT,
    "LicenseRef-own": terms.UNKNOWN,
    "CC-BY-NC-SA-4.0": terms.LIMITED_USE,
}


@given(st.recursive(st.sampled_from(list(LICENCES.items())), combined))
def test_or_takes_min_restriction_while_and_takes_max(case):
    assert terms.evaluate(case[0]).restriction == case[1]


def test_phrases_match_whole_words_and_spdx_tags_are_evaluated(spark):
    texts = [
        "Released UNDER the\nMIT-License; cc by nc, CC_BY_NC.",
        "thunder the mit license, under the mit licenses, cc by ncé",
        "é // SPDX-License-Identifier: (MIT OR GPL-3.0) AND MPL-2.0\nOR 0BSD",
        "SPDX-License-Identifier:\nMIT",
        "the GNU General Public License, version 3",
    ]
    result = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        ([m.word for m in row.mentions], row.licenses, row.restriction)
        for row in result
    ] == [
        ([1, 5, 8], ["cc-by-nc", "mit"], terms.LIMITED_USE),
        ([], [], 0.0),
        ([1], ["gpl-3", "mit", "mpl-2"], terms.WEAK_COPYLEFT),
        ([0], ["unreadable-tag"], terms.UNKNOWN),
        ([1, 1], ["gpl", "gpl-3"], terms.COPYLEFT),
    ]


def test_reports_all_overlapping_matches_of_custom_phrases(spark):
    (row,) = scan_licenses(
        documents(spark, [(1, "no no no")]), {"No, no!": "own"}
    ).collect()
    assert [mention.word for mention in row.mentions] == [0, 1]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(), (9, "x " * 200_000 + "cc by nc")]
    result = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "n_words", "licenses")
    ).collect()
    assert_passed_through(result, rows)
    rows_by_id = {row.doc_id: row for row in result}
    assert [rows_by_id[doc_id].n_words for doc_id in (1, 2, 3, 4)] == [0, 0, 0, 120_000]
    assert [(row.doc_id, row.mentions[0].word) for row in result if row.licenses] == [
        (9, 200_000)
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
