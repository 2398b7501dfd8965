"""Licence detection: find all notice phrases and SPDX tags in a single Aho-Corasick pass."""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.columns import arrow_type, map_texts, with_struct_fields
from skyledger.llm.license_expressions import (
    UNKNOWN,
    LicenseTerms,
    evaluate,
    get_restriction,
)
from skyledger.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

# Common licence notice phrases, mapped to their labels.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = BASE_NOTICES | {
    "under the mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache org licenses license 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 4 0": "cc-by-4",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0-1",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"

_SCAN_SCHEMA = """
    n_words long,
    mentions array<struct<word long, phrase string, labels array<string>, restriction double>>,
    licenses array<string>,
    restriction double
"""
_UNREADABLE_TAG_TERMS = LicenseTerms(frozenset({"unreadable-tag"}), UNKNOWN)
_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))
_TAG_VALUE_PATTERN = re.compile(rb"""[ \t:="']*([^\r\n]*)""")


def scan_licenses(
    documents: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``licenses`` and ``restriction`` to each row. No shuffle.

    Phrases match consecutive words, ignoring ASCII case and ASCII punctuation between them.
    ``mentions`` lists every match, including overlapping ones, with the index of its first word.
    An SPDX tag is scored by the expression on the rest of its line, or labelled ``unreadable-tag``
    if there is no valid expression. ``licenses`` holds the sorted labels of all mentions.
    ``restriction`` is the maximum score across mentions, up to 1 for proprietary texts.

    A null or empty text has no words and no mentions, and without mentions the restriction is 0.
    Rows are scanned independently, so null and duplicate ids do not affect the result.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in notices.items():
        terms = LicenseTerms(frozenset({label}), get_restriction(label))
        pattern = _normalize_words(phrase.encode())
        automaton.add_word(pattern, (phrase, pattern.count(" ") - 1, terms))
    automaton.add_word(f" {SPDX_TAG} ", (SPDX_TAG, len(SPDX_TAG.split()), None))
    automaton.make_automaton()
    arrow_result_type = arrow_type(_SCAN_SCHEMA)

    def scan_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_scan_text(text, automaton) for text in texts], arrow_result_type
        )

    return with_struct_fields(documents, map_texts("text", scan_batch, _SCAN_SCHEMA))


def _normalize_words(text: bytes) -> str:
    """Return lower-case words joined and padded with single spaces, one character per byte."""
    return b" ".join([b"", *text.lower().translate(_TO_SPACES).split(), b""]).decode(
        "latin-1"
    )


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalized = _normalize_words(text)
    matches: list[tuple[int, str, LicenseTerms]] = []
    tag_indices: list[int] = []
    words_read, position = 0, 0
    for end, (phrase, length, terms) in automaton.iter(normalized):
        words_read += normalized.count(" ", position, end)
        position = end
        if terms:
            matches.append((words_read - length, phrase, terms))
        else:
            tag_indices.append(words_read - length)
    if tag_indices:
        matches += _parse_spdx_tags(text, tag_indices)

    mentions = sorted(
        (word_index, phrase, sorted(terms.labels), terms.restriction)
        for word_index, phrase, terms in matches
    )
    labels = sorted({label for *_, terms in matches for label in terms.labels})
    restriction = max((terms.restriction for *_, terms in matches), default=0.0)
    return normalized.count(" ") - 1, mentions, labels, restriction


def _parse_spdx_tags(
    text: bytes, tag_indices: list[int]
) -> Iterator[tuple[int, str, LicenseTerms]]:
    """Evaluate the expression after each tag, using the original text to preserve punctuation."""
    words = TokenizedTexts([text], NOT_ALPHANUMERIC)
    limits = [*words.starts[tag_indices[1:]], len(words.data)]
    for word_index, limit in zip(tag_indices, limits):
        tag_end = words.ends[word_index + len(SPDX_TAG.split()) - 1]
        value = _TAG_VALUE_PATTERN.match(words.data, tag_end, limit)[1]
        yield word_index, SPDX_TAG, evaluate(
            value.decode("latin-1")
        ) or _UNREADABLE_TAG_TERMS
