"""Benchmark decontamination: retrieve test items with BM25, then verify their overlap.

Questions and answers are separate entries in a BM25 index of word n-grams. Each full training text
is used as a query, since quoted content may be scattered across it. An entry's threshold is the
minimum score a leak of that entry can have, so retrieval has no false negatives. Each candidate
item is then verified against the text, with the question and answer checked separately.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    distinct,
    find_in_sorted,
    from_list_array,
    find_runs,
)
from skyledger.llm.block_max_wand import BlockMaxIndex
from skyledger.llm.columns import arrow_type, map_texts
from skyledger.llm.corpus import text_digest, join_results_by_digest
from skyledger.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, ngram_hashes
from skyledger.operators.lookup import Lookup
from skyledger.scratch import materialize, written

WORDS_PER_INDEX = 2**20

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
_EPSILON = 1e-6
_WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]+"
_LEAKS_SCHEMA = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a text leaks a test item.

    A word of the item overlaps if it is part of an n-gram of ``ngram_words`` words that also occurs
    in the text. A leak needs an overlap ratio of at least ``min_overlap`` in the question or the
    answer, and at least ``min_words`` overlapping words in total to rule out chance matches. ASCII
    case and punctuation are ignored.
    """

    ngram_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8


def split_last_sentence(items: DataFrame) -> DataFrame:
    """Split ``text`` into question and answer; the last of multiple sentences is the answer."""
    pattern = r"(?s)^(.*(?:[.?!]\s|\n))(?=\s*\S)(.*)$"
    question, answer = (F.regexp_extract("text", pattern, group) for group in (1, 2))
    question_or_text = F.coalesce(F.nullif(question, F.lit("")), "text")
    return items.select(
        "item_id", question_or_text.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    words_per_index: int = WORDS_PER_INDEX,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``(item_id, question, answer)`` items each text leaks.

    Each leak contains the item id, a score, and the overlap ratios of the question and answer; the
    ratio of a null or empty part is null. The score is the fraction of the question's or answer's
    BM25 weight matched by the text, whichever is higher. Each index holds about ``words_per_index``
    words of items, and with a single index the documents are not shuffled. A larger benchmark takes
    one pass per index; BM25 statistics are computed over all items, so the result is the same.

    Null and empty texts have no leaks. Items with too few words never match, duplicate items count
    once, and item ids may be null. Document ids are not used.
    """
    leaks, previous_passes = F.array().cast(_LEAKS_SCHEMA), []
    for shard_id, index in enumerate(_build_indexes(items, rule, words_per_index)):
        if shard_id:
            pass_df = documents.select(
                text_digest().alias("digest"), F.explode(leaks).alias("leak")
            )
            previous_passes.append(written(pass_df))
        leaks = map_texts("text", index.leaks_of, _LEAKS_SCHEMA)

    def merge_last_pass(previous_leaks: Column) -> Column:
        return F.sort_array(F.array_union(F.coalesce(previous_leaks, F.array()), leaks))

    if not previous_passes:
        return documents.withColumn("leaks", merge_last_pass(F.array()))
    by_digest = reduce(DataFrame.union, previous_passes).groupBy("digest")
    results = by_digest.agg(F.collect_set("leak").alias("leaks"))
    return join_results_by_digest(
        documents, results, lambda row: {"leaks": merge_last_pass(row["leaks"])}
    )


class _ItemIndex:
    """A BM25 index over one shard of test items, with their n-grams for verification.

    Entry ``2 * i`` is the question of item ``i``, and entry ``2 * i + 1`` is its answer.
    """

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule):
        self.rule = rule
        self.leak_type = arrow_type(_LEAKS_SCHEMA)
        items = items.sort_by("item")
        self.item_ids = items["item_id"].to_pylist()
        self.question_sizes = items["question_size"].to_numpy()
        self.ngrams, sizes = from_list_array(items["ngrams"])
        self.bounds = offsets_from_sizes(sizes)

        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "part", "term")]
        )
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        self.entries = 2 * item_indices + postings["part"].to_numpy()
        self.terms = postings["term"].to_numpy()
        self.impacts = postings["impact"].to_numpy()
        # Normalise impacts by each entry's threshold so a single threshold applies to all entries.
        scaled_impacts = np.minimum(self.impacts / postings["threshold"].to_numpy(), 1)
        self.parts = BlockMaxIndex(
            self.terms, self.entries, scaled_impacts, 1 - _EPSILON
        )

    def leaks_of(self, texts: list[bytes]) -> pa.Array:
        ngrams, sizes = _hash_ngrams(texts, self.rule.ngram_words)
        vocabulary = self.parts.vocabulary
        positions, terms = find_in_sorted(vocabulary, ngrams)
        text_ids = (
            np.searchsorted(offsets_from_sizes(sizes), positions, side="right") - 1
        )
        text_ids, terms = np.divmod(
            distinct(text_ids * len(vocabulary) + terms), len(vocabulary)
        )
        sizes = np.bincount(text_ids, minlength=len(texts))
        offsets = offsets_from_sizes(sizes)
        n_items = len(self.item_ids)

        queries, entries, _ = self.parts.retrieve(terms, sizes)
        leaks: list[list[tuple]] = [[] for _ in texts]
        for query, item in zip(
            *np.divmod(distinct(queries * n_items + entries // 2), n_items)
        ):
            query_terms = vocabulary[terms[offsets[query] : offsets[query + 1]]]
            if ratios := self._verify(item, query_terms):
                leaks[query].append(
                    (self.item_ids[item], self._score(item, query_terms), *ratios)
                )
        return pa.array(leaks, self.leak_type)

    def _score(self, item: int, ngrams: np.ndarray) -> float:
        start, end = np.searchsorted(self.entries, [2 * item, 2 * item + 2])
        matches = start + find_in_sorted(ngrams, self.terms[start:end])[0]
        return round(
            np.bincount(self.entries[matches] % 2, self.impacts[matches]).max(), 6
        )

    def _verify(self, item: int, ngrams: np.ndarray) -> list[float | None] | None:
        """Return the question and answer overlap ratios if they meet the leak rule, else None."""
        rule = self.rule
        start, end = self.bounds[item : item + 2]
        matches, _ = find_in_sorted(ngrams, self.ngrams[start:end])
        overlap_mask = np.zeros(end - start + rule.ngram_words - 1, bool)
        overlap_mask[matches[:, None] + np.arange(rule.ngram_words)] = True
        parts = np.split(overlap_mask, [self.question_sizes[item]])
        ratios = [part.mean() if len(part) else None for part in parts]
        meets_min_overlap = max(ratio or 0 for ratio in ratios) >= rule.min_overlap
        return (
            ratios
            if meets_min_overlap and overlap_mask.sum() >= rule.min_words
            else None
        )


def _build_indexes(
    items: DataFrame, rule: LeakRule, words_per_index: int
) -> Iterator[_ItemIndex]:
    ngrams = map_texts(
        F.concat_ws(" ", "question", "answer"),
        lambda texts: to_list_array(*_hash_ngrams(texts, rule.ngram_words)),
        "array<long>",
    )
    question_size = F.zeroifnull(F.regexp_count("question", F.lit(_WORD_PATTERN)))
    items = materialize(
        items.select(
            F.col("item_id").cast("long"),
            question_size.alias("question_size"),
            with_pushdown_barrier(F.struct(ngrams.alias("ngrams"))),
        )
        .withColumn("size", F.size("ngrams") + rule.ngram_words - 1)
        .filter(F.col("size") >= max(rule.min_words, rule.ngram_words))
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "question_size", "ngrams"))
    )
    (total_words,) = items.agg(F.sum("size")).first()
    if not total_words:
        return
    postings = materialize(
        _with_thresholds(_bm25_postings(_split_item_parts(items, rule)))
    )
    n_shards = math.ceil(total_words / words_per_index)
    for shard_id in range(n_shards):
        in_shard = F.pmod("item", F.lit(n_shards)) == shard_id
        if shard_items := items.filter(in_shard).toArrow():
            yield _ItemIndex(shard_items, postings.filter(in_shard).toArrow(), rule)


def _split_item_parts(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return ``(item, part, terms, needed)``: each part's n-grams and how many a leak must match.

    An n-gram is assigned to the part in which it starts. The question's trailing n-grams extend
    into the answer, which lowers the answer's required match count. If they alone could meet the
    answer's overlap threshold, they are assigned to the answer as well.
    """
    boundary_words = rule.ngram_words - 1
    question_size = F.col("question_size")
    answer_size = F.col("size") - question_size
    min_answer_words = answer_size * rule.min_overlap - boundary_words
    answer_start = question_size - F.when(min_answer_words > _EPSILON, 0).otherwise(
        boundary_words
    )

    def build_part(part_id: int, terms: Column, min_words: Column) -> Column:
        needed = F.greatest(F.ceil(min_words / rule.ngram_words - _EPSILON), F.lit(1))
        return F.struct(
            F.lit(part_id).alias("part"), terms.alias("terms"), needed.alias("needed")
        )

    question = F.filter("ngrams", lambda _, position: position < question_size)
    answer = F.filter("ngrams", lambda _, position: position >= answer_start)
    parts = build_part(0, question, question_size * rule.min_overlap), build_part(
        1, answer, min_answer_words
    )
    return items.select("item", F.inline(F.array(*parts))).filter(F.size("terms") > 0)


def _bm25_postings(parts: DataFrame) -> DataFrame:
    """Return one row per part and term. ``impact`` is its fraction of the part's BM25 weight."""
    total_parts, mean_length = parts.agg(F.count("*"), F.avg(F.size("terms"))).first()
    part_window = Window.partitionBy("item", "part")
    term_frequencies = (
        parts.select("item", "part", "needed", F.explode("terms").alias("term"))
        .groupBy("item", "part", "needed", "term")
        .agg(F.count("*").alias("frequency"))
    )
    doc_frequencies = term_frequencies.groupBy("term").agg(
        F.count("*").alias("holders")
    )
    idf = F.log1p((total_parts - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    relative_length = F.sum("frequency").over(part_window) / mean_length
    saturation = F.col("frequency") + _K1 * (1 - _B + _B * relative_length)
    return (
        Lookup(doc_frequencies, ["term"])
        .join(term_frequencies)
        .withColumn("weight", idf * F.col("frequency") * (_K1 + 1) / saturation)
        .withColumn("impact", F.col("weight") / F.sum("weight").over(part_window))
    )


def _with_thresholds(postings: DataFrame) -> DataFrame:
    """Return ``(item, part, term, impact, threshold)`` for each posting.

    ``threshold`` is the total impact of the part's ``needed`` lowest-impact n-grams. The impact of
    a term repeated within a part is divided evenly among its occurrences.
    """
    part_window = Window.partitionBy("item", "part")
    frequency = F.col("frequency")
    occurrence_impact = F.col("impact") / frequency
    n_preceding = (
        F.sum(frequency).over(part_window.orderBy(occurrence_impact, "term"))
        - frequency
    )
    n_selected = F.least(F.greatest(F.col("needed") - n_preceding, F.lit(0)), frequency)
    return (
        postings.withColumn("taken", n_selected)
        .withColumn(
            "threshold", F.sum(F.col("taken") * occurrence_impact).over(part_window)
        )
        .select("item", "part", "term", "impact", "threshold")
    )


def _hash_ngrams(texts: list[bytes], ngram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram hashes of all texts and the n-gram count of each text."""
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
    hashes = ngram_hashes(words.hashes(), ngram_words)[words.remaining() >= ngram_words]
    return hashes.view(np.int64), np.maximum(words.counts - ngram_words + 1, 0)
