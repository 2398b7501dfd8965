"""Line deduplication by pairwise alignment.

A seed is the shortest run of lines starting or ending at a given line that meets the minimum block
size; most are a single line. Every common block is covered by seeds. Each document is paired with
the earliest document containing each of its seeds. The pair is aligned by patience diff, and both
aligned and moved blocks are deleted from the later document.

Pairs can be skewed: a frequent seed may pair much of the corpus with one long document, and an
anthology may share a line with thousands of others. If texts of very different lengths share only
frequent seeds, or very few seeds, the longer text is filtered to lines that occur in the shorter.
No other line can align, so the result is unchanged and the cost scales with the shorter text.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import chunk_slices
from skyledger.llm.columns import (
    arrow_type,
    map_texts,
    text_chunk_slices,
    utf8,
    with_struct_fields,
)
from skyledger.llm.corpus import order_id, text_digest, join_results_by_digest
from skyledger.llm.patience import Pair, align, moved
from skyledger.operators.lookup import Lookup, salted_join
from skyledger.scratch import written

MIN_BLOCK_BYTES = 16
MAX_RARE_DOC_FREQ = 64

_LINES_SCHEMA = "array<struct<place int, hash long, bytes int>>"
_SEEDS_SCHEMA = "array<struct<place int, size int, hash long, occurrence int>>"
_BLOCKS_SCHEMA = "array<struct<start int, end int>>"
_LINES_PER_CHUNK = 2**15
_FETCHED_LINES_PER_SHARED = 256
_LENGTH_SKEW_RATIO = 8


def find_common_blocks(
    documents: DataFrame,
    min_block_bytes: int = MIN_BLOCK_BYTES,
    rare_holders: int = MAX_RARE_DOC_FREQ,
) -> DataFrame:
    """Add ``common_blocks``: the runs of lines that align with those of an earlier document.

    Lines are stripped of ASCII whitespace and compared by 64-bit hash; blank lines are skipped.
    A block is a range ``[start, end)`` of non-blank lines that are also consecutive in document
    ``source_id``. Blocks under ``min_block_bytes`` are ignored as coincidental matches. Duplicates
    within one document are not blocks, and blocks may overlap. A seed is rare if it occurs in at
    most ``rare_holders`` distinct texts; this threshold only affects how lines are fetched.

    Null, empty and blank texts have no blocks. Rows with the same id and text are one document and
    get the same result. Different texts with the same id are ordered by digest; null ids sort last.
    """
    texts = written(_distinct_texts(documents, min_block_bytes))
    block = F.struct("start", "end", "source_id")
    aligned = (
        _with_lines(_find_candidate_pairs(texts, rare_holders), texts)
        .select(
            "digest",
            "first_id",
            "source_id",
            F.inline(_aligned_blocks(min_block_bytes)),
        )
        .withColumn("of_first", block)
    )
    # Exact duplicates need no diff: the entire text matches its first occurrence.
    text_bytes = F.aggregate("lines.bytes", F.lit(0), lambda total, size: total + size)
    exact_duplicates = (
        texts.filter(F.col("last_id") > F.col("first_id"))
        .filter(text_bytes >= max(min_block_bytes, 1))
        .withColumns(
            {"source_id": F.col("first_id"), "start": F.lit(0), "end": F.size("lines")}
        )
        .withColumn("of_copies", block)
    )
    blocks_by_digest = (
        aligned.unionByName(exact_duplicates, allowMissingColumns=True)
        .groupBy("digest", "first_id")
        .agg(
            F.sort_array(F.collect_list("of_first")).alias("of_first"),
            F.collect_list("of_copies").alias("of_copies"),
        )
    )

    def select_blocks(result: Column) -> dict[str, Column]:
        duplicate_blocks = F.when(order_id() > result["first_id"], result["of_copies"])
        return {
            "common_blocks": F.coalesce(duplicate_blocks, result["of_first"], F.array())
        }

    return join_results_by_digest(documents, blocks_by_digest, select_blocks)


def remove_common_blocks(
    documents: DataFrame,
    min_block_bytes: int = MIN_BLOCK_BYTES,
    rare_holders: int = MAX_RARE_DOC_FREQ,
) -> DataFrame:
    """Delete the blocks of :func:`find_common_blocks` from ``text``, and add ``n_removed_lines``.

    Blank lines after a deleted line are also deleted. Nulls and texts without blocks are unchanged.
    """
    result_type = "text binary, n_removed_lines long"
    arrow_result_type = arrow_type(result_type)

    def remove_blocks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, blocks in batches:
            for chunk in text_chunk_slices(texts):
                deduplicated = map(
                    _delete_blocks, texts[chunk].to_pylist(), blocks[chunk].to_pylist()
                )
                yield pa.array(deduplicated, arrow_result_type)

    has_blocks = F.size("common_blocks") > 0
    affected_text = utf8(F.when(has_blocks, F.col("text")))
    result = F.arrow_udf(remove_blocks, result_type)(affected_text, "common_blocks")
    text = F.when(has_blocks, result["text"].cast("string")).otherwise(F.col("text"))
    documents_with_blocks = find_common_blocks(documents, min_block_bytes, rare_holders)
    return with_struct_fields(documents_with_blocks, result.withField("text", text))


def _distinct_texts(documents: DataFrame, min_block_bytes: int) -> DataFrame:
    rows = documents.select(
        text_digest(), order_id(), _lines_and_seeds(min_block_bytes)
    )
    return (
        rows.toDF("digest", "id", "text")
        .groupBy("digest")
        .agg(F.min("id"), F.max("id"), F.first("text"))
        .toDF("digest", "first_id", "last_id", "text")
        .select(
            "digest",
            "first_id",
            "last_id",
            "text.*",
            F.size("text.lines").alias("length"),
        )
    )


def _lines_and_seeds(min_block_bytes: int) -> Column:
    """Extract non-blank lines and seeds from ``text``. ``occurrence`` numbers repeated seeds."""
    result_type = f"lines {_LINES_SCHEMA}, seeds {_SEEDS_SCHEMA}"
    arrow_result_type = arrow_type(result_type)
    min_bytes = max(min_block_bytes, 1)

    def hash_bytes(data: bytes) -> int:
        return xxhash.xxh3_64_intdigest(data) - 2**63

    def split_text(text: bytes) -> tuple[list[tuple], list[tuple]]:
        lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        offsets = [0, *accumulate(map(len, lines))]
        spans = set()
        for pos, offset in enumerate(offsets):
            if offset + min_bytes <= offsets[-1]:
                spans.add((pos, bisect_left(offsets, offset + min_bytes)))
            if offset >= min_bytes:
                spans.add((bisect_right(offsets, offset - min_bytes) - 1, pos))
        occurrences: Counter[int] = Counter()
        seeds = []
        for start, end in sorted(spans):
            seed_hash = hash_bytes(b"\n".join(lines[start:end]))
            occurrences[seed_hash] += 1
            seeds.append((start, end - start, seed_hash, occurrences[seed_hash]))
        return [
            (pos, hash_bytes(line), len(line)) for pos, line in enumerate(lines)
        ], seeds

    return map_texts(
        "text",
        lambda texts: pa.array(map(split_text, texts), arrow_result_type),
        result_type,
    )


def _find_candidate_pairs(texts: DataFrame, rare_holders: int) -> DataFrame:
    """Pair each text with the earliest text containing each of its seeds.

    ``runs`` lists the pair's multi-line seeds.
    """
    join_keys = ["hash", "occurrence"]
    seeds = texts.select("digest", "first_id", "length", F.inline("seeds"))
    seed_index = (
        seeds.groupBy(*join_keys)
        .agg(
            F.min(F.struct("first_id", "digest", "place", "length")).alias("first"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1")
        .selectExpr(
            *join_keys,
            "holders",
            "first.first_id AS source_id",
            "first.digest AS source",
            "first.place AS source_place",
            "first.length AS source_length",
        )
    )
    run = F.when(F.col("size") > 1, F.struct("place", "source_place", "size"))
    total_length = F.col("length") + F.col("source_length")
    has_min_overlap = total_length <= _FETCHED_LINES_PER_SHARED * F.count("*")
    length_cols = "length", "source_length"
    has_similar_length = (
        F.greatest(*length_cols) / F.least(*length_cols) <= _LENGTH_SKEW_RATIO
    )
    return written(
        Lookup(seed_index, join_keys)
        .join(seeds)
        .filter("digest != source")
        .groupBy("digest", "first_id", "length", "source", "source_id", "source_length")
        .agg(
            (
                has_similar_length
                | ((F.min("holders") <= rare_holders) & has_min_overlap)
            ).alias("whole"),
            F.collect_list(run).alias("runs"),
        )
    )


def _with_lines(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``lines`` and ``source_lines``, each containing at least the pair's shared lines."""
    texts = texts.select("digest", "lines")
    sources = texts.toDF("source", "source_lines")
    full_text_pairs = salted_join(
        pairs.filter("whole"), sources, ["source"], spread_by=["digest"]
    )
    skewed_pairs = _with_shared_lines(pairs.filter(~F.col("whole")), texts)
    return full_text_pairs.join(texts, "digest").unionByName(skewed_pairs)


def _with_shared_lines(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add all lines of each pair's shorter text, and only the shared lines of the longer text."""
    pair_keys = ["digest", "source"]

    def swap_by_length(columns: list[str], aliases: list[str]) -> dict[str, Column]:
        """Alias two columns, swapping their values if the source is the shorter text."""
        is_shorter = F.col("length") <= F.col("source_length")
        return {
            alias: F.when(is_shorter, F.col(column)).otherwise(F.col(other_column))
            for alias, column, other_column in zip(aliases, columns, reversed(columns))
        }

    paired_digests = pairs.select(
        F.explode(F.array(*pair_keys)).alias("digest")
    ).distinct()
    texts = Lookup(paired_digests, ["digest"]).join(texts, "left_semi")
    pairs = pairs.withColumns(swap_by_length(pair_keys, ["shorter", "longer"]))
    shorter_texts = texts.toDF("shorter", "shorter_lines")
    pairs = written(salted_join(pairs, shorter_texts, ["shorter"], spread_by=pair_keys))

    hashes = F.explode(F.array_distinct("shorter_lines.hash")).alias("hash")
    lines = texts.select(F.col("digest").alias("longer"), F.inline("lines"))
    shared_lines = (
        salted_join(
            pairs.select(*pair_keys, "longer", hashes), lines, ["longer", "hash"]
        )
        .groupBy(*pair_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "hash", "bytes"))).alias(
                "longer_lines"
            )
        )
    )
    return (
        pairs.join(shared_lines, pair_keys)
        .withColumns(
            swap_by_length(["shorter_lines", "longer_lines"], ["lines", "source_lines"])
        )
        .drop("shorter", "longer", "shorter_lines", "longer_lines")
    )


def _aligned_blocks(min_block_bytes: int) -> Column:
    arrow_result_type = arrow_type(_BLOCKS_SCHEMA)

    def find_blocks(
        hashes: list[int],
        source_hashes: list[int],
        positions: list[int],
        source_positions: list[int],
        length: int,
        source_length: int,
        sizes: list[int],
        runs: list[dict],
    ) -> list[tuple[int, int]]:
        size_by_pos = dict(zip(positions, sizes))
        left, positions = _insert_gap_markers(hashes, positions, length)
        right, source_positions = _insert_gap_markers(
            source_hashes, source_positions, source_length
        )
        alignment = align(left, right)
        matches = {
            (positions[index], source_positions[source_index])
            for index, source_index in alignment + moved(left, right, alignment)
        }
        # The diff may match a repeated line elsewhere and split a common run, so restore such runs.
        blocks = _matches_to_blocks(matches, size_by_pos, min_block_bytes)
        covered = {pos for block in blocks for pos in range(*block)}
        recovered = {
            (run["place"] + offset, run["source_place"] + offset)
            for run in runs
            if not covered.issuperset(range(run["place"], run["place"] + run["size"]))
            for offset in range(run["size"])
        }
        return (
            _matches_to_blocks(matches | recovered, size_by_pos, min_block_bytes)
            if recovered
            else blocks
        )

    def align_pairs(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            line_counts = sum(
                hashes.value_lengths().to_numpy() for hashes in columns[:2]
            )
            for chunk in chunk_slices(line_counts, _LINES_PER_CHUNK):
                column_values = (column[chunk].to_pylist() for column in columns)
                yield pa.array(map(find_blocks, *column_values), arrow_result_type)

    return F.arrow_udf(align_pairs, _BLOCKS_SCHEMA)(
        "lines.hash",
        "source_lines.hash",
        "lines.place",
        "source_lines.place",
        "length",
        "source_length",
        "lines.bytes",
        "runs",
    )


def _insert_gap_markers(
    hashes: list[int], positions: list[int], length: int
) -> tuple[list[int | None], list[int]]:
    """Insert a ``None`` hash for each run of omitted lines, to align the same as the full text."""
    if len(positions) == length:
        return hashes, positions
    hash_by_pos = dict(zip(positions, hashes))
    positions = sorted({0, *positions, *(pos + 1 for pos in positions)} - {length})
    return [hash_by_pos.get(pos) for pos in positions], positions


def _matches_to_blocks(
    matches: set[Pair], size_by_pos: dict[int, int], min_bytes: int
) -> list[tuple[int, int]]:
    """Merge matches adjacent in both texts into ``(start, end)`` blocks of at least ``min_bytes``."""
    blocks = set()
    for start, source_start in matches:
        if (start - 1, source_start - 1) not in matches:
            end, size = start, 0
            while (end, source_start + end - start) in matches:
                end, size = end + 1, size + size_by_pos[end]
            if size >= min_bytes:
                blocks.add((start, end))
    return sorted(blocks)


def _delete_blocks(text: bytes, blocks: list[dict]) -> tuple[bytes, int]:
    removed_positions = {
        pos for block in blocks for pos in range(block["start"], block["end"])
    }
    retained_lines, pos = [], -1
    for line in text.split(b"\n"):
        pos += bool(line.strip())
        if pos not in removed_positions:
            retained_lines.append(line)
    return b"\n".join(retained_lines), len(removed_positions)
