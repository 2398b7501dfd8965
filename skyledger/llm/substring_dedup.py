"""Substring deduplication using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003): every window of ``min_words`` words selects
   its minimum-hash n-gram as an anchor. Identical windows select the same n-gram, so no repeat is
   missed even though only about one position in seven is an anchor.
2. An anchor that occurs more than once in the corpus becomes a seed. Each seed stores its flanks:
   the remaining words of the windows that selected it.
3. Seeds are grouped by anchor, and each is extended in both directions against earlier seeds.
4. Matches of at least ``min_words`` words are merged into maximal repeats.

Comparing all seeds of a hot anchor would be quadratic. A hot anchor instead emits one seed per
window, keyed by the hash of the whole window, so the earliest seed fully matches all the others.
Each block extends its seeds locally first and shuffles only those that could still be the earliest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    from_list_array,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from skyledger.llm.columns import text_chunk_slices, utf8, with_struct_fields
from skyledger.llm.corpus import (
    BLOCK_BYTES,
    Block,
    CountLookup,
    TextBlocks,
    order_id,
    join_results_by_digest,
)
from skyledger.llm.words import TokenizedTexts, ngram_hashes

MIN_WORDS = 20
HOT_ANCHOR_THRESHOLD = 32

_MATCH_FIELDS = [
    "digest",
    "first_id",
    "start",
    "end",
    "source_id",
    "source_start",
    "whole_copy",
]
_MATCHES_SCHEMA = """
    digest binary, first_id long, start long, end long,
    source_id long, source_start long, whole_copy boolean
"""
_SEEDS_AND_MATCHES_SCHEMA = (
    f"{_MATCHES_SCHEMA}, anchor long, lead long, flanks array<long>"
)
_REPEAT_FIELDS = _MATCH_FIELDS[2:]
_REPEATS_SCHEMA = """
    digest binary, first_id long,
    repeats array<struct<
        start long, end long, source_id long, source_start long, whole_copy boolean>>
"""


def find_repeats(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``repeats`` column with the spans of at least ``min_words`` words that occur earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. A span covers words ``[start, end)`` and matches document ``source_id`` at
    ``source_start``. Spans may overlap but are never nested, and together they cover exactly the
    duplicate windows. Words are split on ASCII whitespace and compared by 64-bit hash without
    normalisation. ``crowded_anchor`` and ``block_bytes`` only control how the work is partitioned
    and do not affect which words are covered.

    Null, empty and short texts have no repeats. Rows with the same id and text are one document and
    get the same result. Different texts with the same id are ordered by digest; null ids sort last.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")

    def match_across_blocks(table: pa.Table) -> pa.Table:
        local_matches = table.filter(table["source_id"].is_valid()).select(
            _MATCH_FIELDS
        )
        matches, _ = _extend_seeds(
            table.filter(table["source_id"].is_null()), min_words
        )
        return pa.concat_tables([local_matches, matches])

    blocks = TextBlocks(documents, block_bytes)
    seeds = blocks.map_with_counts(
        partial(_select_anchors, min_words),
        partial(_find_seeds_and_matches, min_words, crowded_anchor),
        _SEEDS_AND_MATCHES_SCHEMA,
    )
    repeats = (
        seeds.groupBy(F.pmod("anchor", F.lit(blocks.count)))
        .applyInArrow(match_across_blocks, _MATCHES_SCHEMA)
        .groupBy(F.pmod(F.xxhash64("digest"), F.lit(blocks.count)))
        .applyInArrow(_repeats_by_text, _REPEATS_SCHEMA)
    )

    def select_document_repeats(result: Column) -> dict[str, Column]:
        is_later_copy = order_id() > result["first_id"]
        doc_repeats = F.filter(
            result["repeats"], lambda repeat: repeat["whole_copy"] == is_later_copy
        )
        spans = F.transform(doc_repeats, lambda repeat: repeat.dropFields("whole_copy"))
        return {"repeats": F.coalesce(spans, F.array())}

    return join_results_by_digest(documents, repeats, select_document_repeats)


def remove_repeats(
    documents: DataFrame, min_words: int = MIN_WORDS, **partition_options: int
) -> DataFrame:
    """Remove the :func:`find_repeats` spans from ``text`` and add ``n_words`` and ``n_removed``.

    Each word is removed with its trailing whitespace; all other bytes are preserved. A null text
    stays null.
    """

    def remove_batch_spans(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, starts, ends in batches:
            for chunk in text_chunk_slices(texts):
                yield _remove_spans(
                    texts[chunk].to_pylist(), starts[chunk], ends[chunk]
                )

    result = F.arrow_udf(
        remove_batch_spans, "text binary, n_words long, n_removed long"
    )(utf8("text"), "repeats.start", "repeats.end")
    text = F.when(F.col("text").isNotNull(), result["text"].cast("string"))
    repeats = find_repeats(documents, min_words, **partition_options)
    return with_struct_fields(repeats, result.withField("text", text))


class _WinnowedBlock:
    """The start position of each window in a block, with the position and hash of its anchor."""

    def __init__(self, block: Block, min_words: int):
        self.words = TokenizedTexts(block.texts)
        self.hashes = self.words.hashes()
        self.anchor_words = max(1, 2 * min_words // 5)
        ngrams = ngram_hashes(self.hashes, self.anchor_words)
        # Pack the offset within the window into the low bits, so ties go to the leftmost n-gram.
        ngrams_per_window = min_words - self.anchor_words + 1
        offset_mask = np.uint64(2 ** ngrams_per_window.bit_length() - 1)
        high_bits = ngrams & ~offset_mask
        minima = high_bits.copy()
        for offset in range(1, ngrams_per_window):
            np.minimum(
                minima[:-offset],
                high_bits[offset:] | np.uint64(offset),
                out=minima[:-offset],
            )
        self.windows = np.flatnonzero(self.words.remaining() >= min_words)
        self.places = self.windows + (minima[self.windows] & offset_mask).astype(
            np.int64
        )
        self.anchors = ngrams[self.places]


def _select_anchors(min_words: int, block: Block) -> np.ndarray:
    winnowed = _WinnowedBlock(block, min_words)
    return winnowed.anchors[run_start_mask(winnowed.places)]


def _find_seeds_and_matches(
    min_words: int, crowded_anchor: int, block: Block, count_of: CountLookup
) -> pa.Table:
    """Return the matches within a block and the seeds that still need cross-block matching."""
    winnowed = _WinnowedBlock(block, min_words)
    words = winnowed.words
    windows = winnowed.windows
    positions = winnowed.places
    run_starts, sizes = find_runs(positions)
    counts = np.repeat(count_of(winnowed.anchors[run_starts]), sizes)
    is_hot = counts > crowded_anchor
    run_starts, sizes = find_runs(positions, np.where(is_hot, windows, -1))
    is_repeated = counts[run_starts] > 1
    run_starts = run_starts[is_repeated]
    sizes = sizes[is_repeated]

    span_start = windows[run_starts]
    start = positions[run_starts]
    end = start + winnowed.anchor_words
    span_end = span_start + sizes - 1 + min_words
    anchors = winnowed.anchors[run_starts]
    hot_seeds = np.flatnonzero(is_hot[run_starts])
    hot_word_idx = concat_ranges(
        span_start[hot_seeds], np.full(len(hot_seeds), min_words)
    )
    anchors[hot_seeds] = ngram_hashes(winnowed.hashes[hot_word_idx], min_words)[
        ::min_words
    ]
    flank_sizes = np.column_stack((start - span_start, span_end - end))
    flanks = winnowed.hashes[
        concat_ranges(np.column_stack((span_start, end)).ravel(), flank_sizes.ravel())
    ]
    text_idx = np.searchsorted(words.bounds, start, "right") - 1
    digests = block.digests()
    seeds = pa.table(
        {
            "digest": digests.take(text_idx),
            "first_id": block.first_ids[text_idx],
            "start": start - words.bounds[text_idx],
            "end": end - words.bounds[text_idx],
            "anchor": anchors.view(np.int64),
            "lead": start - span_start,
            "flanks": to_list_array(flanks.view(np.int64), flank_sizes.sum(axis=1)),
        }
    )
    matches, unresolved_seeds = _extend_seeds(seeds, min_words)

    zeros = np.zeros(len(block.texts), np.int64)
    full_text_spans = pa.table(
        [
            digests,
            block.first_ids,
            zeros,
            words.counts,
            block.first_ids,
            zeros,
            zeros == 0,
        ],
        _MATCH_FIELDS,
    )
    exact_duplicates = full_text_spans.filter(
        (block.copies > 1) & (words.counts >= min_words)
    )
    resolved = pa.concat_tables([_merge_maximal_matches(matches), exact_duplicates])
    # Resolved matches only pass through the shuffle, so any evenly distributed key works as anchor.
    resolved = resolved.append_column(
        "anchor", pa.array(np.full(len(resolved), block.number))
    )
    return pa.concat_tables([resolved, unresolved_seeds], promote_options="default")


def _extend_seeds(seeds: pa.Table, min_words: int) -> tuple[pa.Table, pa.Table]:
    """Return matches of at least ``min_words`` words, and the seeds with no full earlier match.

    Each iteration extends all active seeds against the earliest active seed with the same anchor,
    which then leaves the active set. Fully matched seeds leave it too, because anything they could
    match is also matched by their earlier source. Before the loop, each seed is compared with the
    previous one in the same text, so that a periodic region becomes a single repeat.
    """
    sort_keys = ("anchor", "first_id", "digest", "start")
    seeds = seeds.sort_by([(name, "ascending") for name in sort_keys])
    anchor, first_id, start, end, left_size = (
        seeds[name].to_numpy()
        for name in ("anchor", "first_id", "start", "end", "lead")
    )
    flanks, sizes = from_list_array(seeds["flanks"])
    right_start = offsets_from_sizes(sizes)[:-1] + left_size
    right_size = sizes - left_size
    max_left, max_right = np.full((2, len(seeds)), -1)
    is_unresolved = np.ones(len(seeds), bool)
    extensions = [np.zeros((4, 0), np.int64)]

    def extend(target: np.ndarray, source: np.ndarray) -> None:
        target_pos = right_start[target]
        source_pos = right_start[source]
        left = _match_lengths(
            flanks,
            target_pos - 1,
            source_pos - 1,
            np.minimum(left_size[target], left_size[source]),
            -1,
        )
        right = _match_lengths(
            flanks,
            target_pos,
            source_pos,
            np.minimum(right_size[target], right_size[source]),
            1,
        )

        is_long_enough = left + end[target] - start[target] + right >= min_words
        is_new = is_long_enough & (
            (left > max_left[target]) | (right > max_right[target])
        )
        extensions.append(np.stack((target, source, left, right))[:, is_new])
        np.maximum.at(max_left, target[is_new], left[is_new])
        np.maximum.at(max_right, target[is_new], right[is_new])
        is_unresolved[target] = (left < left_size[target]) | (
            right < right_size[target]
        )

    repeated_in_text = np.flatnonzero(
        ~run_start_mask(anchor, _dictionary_encode_digests(seeds))
    )
    extend(repeated_in_text, repeated_in_text - 1)
    target = np.flatnonzero(is_unresolved)
    while len(target):
        is_earliest = run_start_mask(anchor[target])
        earliest = target[is_earliest][np.cumsum(is_earliest)[~is_earliest] - 1]
        target = target[~is_earliest]
        extend(target, earliest)
        target = target[is_unresolved[target]]

    target, source, left, right = np.hstack(extensions)
    matches = {
        "digest": seeds["digest"].take(target),
        "first_id": first_id[target],
        "start": start[target] - left,
        "end": end[target] + right,
        "source_id": first_id[source],
        "source_start": start[source] - left,
        "whole_copy": np.zeros(len(target), bool),
    }
    return pa.table(matches), seeds.filter(is_unresolved)


def _match_lengths(
    words: np.ndarray,
    target_pos: np.ndarray,
    source_pos: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive equal words per position pair in direction ``step``, up to ``max_lengths``."""
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        shift = step * lengths[active]
        active = active[
            words[target_pos[active] + shift] == words[source_pos[active] + shift]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def _merge_maximal_matches(matches: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent matches on the same diagonal, then drop nested matches."""
    if not len(matches):
        return matches
    start, end, source_id, source_start, whole_copy = (
        matches[name].to_numpy() for name in _REPEAT_FIELDS
    )
    text_key = 2 * _dictionary_encode_digests(matches) + whole_copy
    diagonal = source_start - start

    def max_preceding_end(
        order: np.ndarray, is_run_start: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the maximum end over the preceding rows of each run; negative for its first row."""
        run_offset = np.cumsum(is_run_start) << 32
        return (
            np.concatenate(([0], np.maximum.accumulate(run_offset + ends[order])[:-1]))
            - run_offset
        )

    order = np.lexsort((start, diagonal, source_id, text_key))
    is_run_start = run_start_mask(text_key[order], source_id[order], diagonal[order])
    boundaries = np.flatnonzero(
        start[order] > max_preceding_end(order, is_run_start, end)
    )
    merged_idx = order[boundaries]
    merged_ends = np.maximum.reduceat(end[order], boundaries)

    order = np.lexsort((-merged_ends, start[merged_idx], text_key[merged_idx]))
    is_run_start = run_start_mask(text_key[merged_idx][order])
    maximal = order[
        merged_ends[order] > max_preceding_end(order, is_run_start, merged_ends)
    ]
    ends = pa.array(merged_ends[maximal])
    return matches.take(merged_idx[maximal]).set_column(
        _MATCH_FIELDS.index("end"), "end", ends
    )


def _repeats_by_text(matches: pa.Table) -> pa.Table:
    repeats = _merge_maximal_matches(matches)
    run_starts, sizes = find_runs(_dictionary_encode_digests(repeats))
    spans = repeats.select(_REPEAT_FIELDS).to_struct_array().combine_chunks()
    texts = repeats.select(["digest", "first_id"]).take(run_starts)
    return texts.append_column("repeats", to_list_array(spans, sizes))


def _dictionary_encode_digests(table: pa.Table) -> np.ndarray:
    return (
        table["digest"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _remove_spans(texts: list[bytes], starts: pa.Array, ends: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    (starts, sizes), (ends, _) = from_list_array(starts), from_list_array(ends)
    text_starts = np.repeat(words.bounds[:-1], sizes)
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(coverage_deltas, text_starts + starts, 1)
    np.add.at(coverage_deltas, text_starts + ends, -1)
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    deduplicated = list(texts)
    for text_idx in np.flatnonzero(sizes):
        word_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
        byte_starts = words.starts[word_slice] - words.offsets[text_idx]
        lengths = np.diff(byte_starts, prepend=0, append=len(texts[text_idx]))
        keep_mask = np.repeat(np.append(True, ~is_removed[word_slice]), lengths)
        deduplicated[text_idx] = np.frombuffer(texts[text_idx], np.uint8)[
            keep_mask
        ].tobytes()
    fields = [
        pa.array(deduplicated, pa.binary()),
        words.counts,
        np.diff(offsets_from_sizes(is_removed)[words.bounds]),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])
