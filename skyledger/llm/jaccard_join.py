"""Exact n-gram Jaccard join by prefix filtering (after Xiao, Wang, Lin and Yu, WWW 2008).

With every set sorted rarest shingle first, two similar sets must share a shingle in their prefixes.
Sets are joined on those prefix shingles; length, positional and suffix filters prune most candidate
pairs, and each remaining pair is verified once. A shingle unique to one text cannot match, so it is
only counted, and a text whose prefix contains only unique shingles is pruned up front.

A group of n near-duplicates has n * n edges, but n of them are enough to connect it. Clustering
therefore first pairs the texts containing each shingle with the most central of them, then
completes the join for texts still in different clusters. No edge between two clusters is missed.
"""

import gc
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.llm.arrays import (
    offsets_from_sizes,
    distinct,
    from_list_array,
    segment_ids_from_sizes,
    chunk_slices,
    concat_ranges,
)
from skyledger.llm.columns import temp_column_name
from skyledger.llm.corpus import (
    BLOCK_BYTES,
    MAX_ID,
    Block,
    CountLookup,
    TextBlocks,
    order_id,
    text_digest,
    join_results_by_digest,
)
from skyledger.llm.words import TokenizedTexts, ngram_hashes
from skyledger.operators.components import connected_components
from skyledger.operators.lookup import Lookup
from skyledger.scratch import materialize, written

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
POSTINGS_PER_TILE = 512

# A token packs a shingle's frequency class above its hash bits, so tokens sort rarest first.
_HASH_BITS = 55
_CLASSES_PER_DOUBLING = 4
# A node id packs, from high to low bits: inverted centrality, block number, index within the block.
_TEXT_BITS = 22
_BLOCK_BITS = 28
_CENTRALITY_STEPS = 32
_SKETCH_COLUMNS = ("sketch_0", "sketch_1", "sketch_2", "sketch_3")
_TOKENS_PER_CHUNK = 2**17

_SETS_SCHEMA = "node long, digest binary, first_id long, copies long, size long, tokens array<long>"
_POSTINGS_SCHEMA = ", ".join(
    f"{name} long"
    for name in ("token", "node", "size", "rest", "previous", *_SKETCH_COLUMNS)
)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer words than a shingle
    is treated as one shingle; a null or blank text has no shingles and never matches.
    """

    shingle_words: int = SHINGLE_WORDS
    min_percent: int = MIN_SIMILARITY_PERCENT

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return -(-size * self.min_percent // 100)

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


class JaccardJoin:
    """A Jaccard self-join over a corpus. Shingle sets are computed once and reused by all queries.

    Rows with the same text share one set. Rows with the same id but different texts are separate
    documents, and null ids sort last. Shingles are compared by 55-bit hash.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: Similarity = Similarity(),
        holders_per_tile: int = POSTINGS_PER_TILE,
        block_bytes: int = BLOCK_BYTES,
    ):
        self.documents = documents
        self.similarity = similarity
        self.holders_per_tile = holders_per_tile
        self._sets = written(
            TextBlocks(documents, block_bytes).map_with_counts(
                partial(_all_shingles, similarity),
                partial(_ordered_sets, similarity),
                _SETS_SCHEMA,
            )
        )
        self._linkable = self._sets.filter("tokens IS NOT NULL").select(
            "node", "size", "tokens"
        )
        self._postings = self._linkable.mapInArrow(
            partial(_build_prefix_postings, similarity), _POSTINGS_SCHEMA
        )

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for each row.

        ``component_id`` is the minimum document id in the row's connected component.
        """
        sets = self._clustered_sets().select("digest", "size", "component_id")
        doc_digests = self.documents.select("doc_id", text_digest().alias("digest"))
        component_id = F.when(F.col("component_id") < MAX_ID, F.col("component_id"))
        # AQE splits the skewed partition of a heavily duplicated text; only ids are shuffled.
        return doc_digests.join(sets, "digest", "left").select(
            "doc_id",
            F.zeroifnull("size").alias("n_shingles"),
            F.coalesce(component_id, "doc_id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the documents, keeping the row with the smallest id in each component.

        Ties are broken by the smallest text. All rows without words are kept.
        """
        duplicate_sets = self._clustered_sets().filter("copies > 1 OR is_linked")
        cluster_col = temp_column_name()
        clustered_df = join_results_by_digest(
            self.documents,
            duplicate_sets.select("digest", "component", "component_id"),
            lambda row: {cluster_col: row},
        )
        singletons = clustered_df.filter(F.col(cluster_col)["component"].isNull()).drop(
            cluster_col
        )
        representatives = (
            clustered_df.filter(order_id() == F.col(cluster_col)["component_id"])
            .select(f"{cluster_col}.component", F.struct("*").alias("row"))
            .groupBy("component")
            .agg(F.min_by("row", "row.text").alias("row"))
        )
        return singletons.union(representatives.select("row.*").drop(cluster_col))

    def pairs(self) -> DataFrame:
        """Return ``(doc_id, other_id, jaccard)`` for every matching pair of distinct texts.

        Each text is identified by its minimum document id. The output grows quadratically with the
        size of a near-duplicate group.
        """
        ids = self._sets.select("node", "first_id")
        return (
            self._all_links()
            .join(ids, "node")
            .join(ids.toDF("other", "other_id"), "other")
            .select(
                F.least("first_id", "other_id").alias("doc_id"),
                F.greatest("first_id", "other_id").alias("other_id"),
                "jaccard",
            )
        )

    def link_counts(self) -> DataFrame:
        """Return ``(doc_id, text_id, n_links)`` for each row, counting the other rows it matches.

        ``text_id`` identifies the row's text as in :meth:`pairs` and is null for a text without
        words. This is as expensive as :meth:`pairs`.
        """
        both_directions = F.array(F.array("node", "other"), F.array("other", "node"))
        match_counts = (
            self._all_links()
            .select(F.explode(both_directions).alias("ends"))
            .selectExpr("ends[0] AS node", "ends[1] AS other")
            .join(self._sets.selectExpr("node AS other", "copies"), "other")
            .groupBy("node")
            .agg(F.sum("copies").alias("partners"))
        )
        doc_digests = self.documents.select("doc_id", text_digest().alias("digest"))
        n_links = F.zeroifnull(F.col("copies") - 1 + F.zeroifnull("partners"))
        return doc_digests.join(
            self._sets.join(match_counts, "node", "left"), "digest", "left"
        ).select("doc_id", F.col("first_id").alias("text_id"), n_links.alias("n_links"))

    def _all_links(self) -> DataFrame:
        unclustered = self._postings.withColumn("component", F.col("node"))
        return self._verified(materialize(self._pairs_across_clusters(unclustered)))

    def _clustered_sets(self) -> DataFrame:
        """Return the sets with ``is_linked``, ``component`` (node id) and ``component_id``."""
        self._release_finished_steps()
        hub_pairs = materialize(self._pairs_with_hubs())
        clusters = Lookup(
            connected_components(self._verified(hub_pairs)).drop("size"), ["node"]
        )
        self._release_finished_steps()

        cluster_id = F.coalesce("component", "node")
        postings = clusters.join(self._postings, "left").withColumn(
            "component", cluster_id
        )
        new_pairs = self._pairs_across_clusters(postings).join(
            hub_pairs, ["node", "other"], "left_anti"
        )
        edges = self._verified(materialize(new_pairs))
        self._release_finished_steps()
        cluster_edges = edges.selectExpr(
            "component AS node", "other_component AS other"
        )
        merged = connected_components(cluster_edges).selectExpr(
            "node AS star", "component AS merged"
        )
        self._release_finished_steps()

        sets = clusters.join(self._sets.drop("tokens"), "left").withColumn(
            "star", cluster_id
        )
        sets = Lookup(merged, ["star"]).join(sets, "left")
        sets = sets.withColumns(
            {
                "is_linked": F.coalesce("component", "merged").isNotNull(),
                "component": F.coalesce("merged", "star"),
            }
        )
        min_ids = (
            sets.filter("is_linked")
            .groupBy("component")
            .agg(F.min("first_id").alias("name"))
        )
        labelled_sets = Lookup(min_ids, ["component"]).join(sets, "left")
        return labelled_sets.withColumn("component_id", F.coalesce("name", "first_id"))

    def _release_finished_steps(self) -> None:
        """Force GC, as Spark keeps shuffle files and broadcasts until their plan is collected."""
        gc.collect()
        self.documents.sparkSession._jvm.java.lang.System.gc()

    def _pairs_with_hubs(self) -> DataFrame:
        """Return candidate pairs of each prefix shingle's most central text and its other texts."""
        postings = self._postings.select("token", "node", "size", "rest")
        hubs = (
            postings.groupBy("token")
            .agg(
                F.min("node").alias("other"),
                F.min_by("size", "node").alias("other_size"),
                F.min_by("rest", "node").alias("other_rest"),
                F.count("*").alias("holders"),
            )
            .filter("holders > 1")
        )
        # Materialise the hubs first so AQE can split the skewed partition of a hot shingle.
        candidates = postings.join(materialize(hubs), "token").filter("node != other")
        candidates = candidates.filter(self._lengths_and_positions_allow())
        return candidates.select("node", "other").distinct()

    def _pairs_across_clusters(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose ``component`` differs, with the larger node first.

        Every such pair has a node outside the shingle's largest cluster, so only those postings
        form the probe side. The index side is salted into tiles to spread hot shingles over tasks.
        """
        cross_cluster_tokens = (
            postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                F.max(F.struct("count", "component"))["component"].alias("largest"),
                F.ceil(F.sum("count") / self.holders_per_tile).alias("tiles"),
                F.count("*").alias("clusters"),
            )
            .filter("clusters > 1")
            .drop("clusters")
        )
        shared_postings = materialize(
            Lookup(cross_cluster_tokens, ["token"]).join(postings)
        )
        all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        probe_df = shared_postings.filter("component != largest").withColumn(
            "tile", all_tiles
        )
        payload_columns = ("component", "size", "rest", "previous", *_SKETCH_COLUMNS)
        index_df = shared_postings.select(
            "token",
            F.pmod(F.xxhash64("node"), "tiles").alias("tile"),
            F.col("node").alias("other"),
            *(F.col(name).alias(f"other_{name}") for name in payload_columns),
        )
        candidates = (
            probe_df.join(index_df, ["token", "tile"])
            .filter(
                "component != other_component AND (other_component = largest OR node > other)"
            )
            # A pair that also shares the previous shingle has already been generated.
            .filter("previous != other_previous OR previous = 0")
            .filter(self._lengths_and_positions_allow() & self._suffixes_allow())
        )
        return candidates.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
            F.greatest("component", "other_component").alias("component"),
            F.least("component", "other_component").alias("other_component"),
        ).distinct()

    def _lengths_and_positions_allow(self) -> Column:
        """Return the combined length and positional filter.

        It assumes the join shingle is the pair's first shared shingle. A true match always passes
        on that shingle.
        """
        size = F.col("size")
        other_size = F.col("other_size")
        length_filter = self.similarity.holds(
            F.least(size, other_size), size, other_size
        )
        positional_filter = self.similarity.holds(
            F.least("rest", "other_rest"), size, other_size
        )
        return length_filter & positional_filter

    def _suffixes_allow(self) -> Column:
        """Return the suffix filter. Each differing sketch bit implies an unshared shingle."""
        hamming_distance = sum(
            F.bit_count(F.col(part).bitwiseXOR(F.col(f"other_{part}")))
            for part in _SKETCH_COLUMNS
        )
        max_overlap = F.shiftright(
            F.col("rest") + F.col("other_rest") - hamming_distance, 1
        )
        return self.similarity.holds(max_overlap, F.col("size"), F.col("other_size"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the materialised pairs that match. Only the sets they reference are shuffled."""
        joined_df = pairs
        for key, prefix in (("node", ""), ("other", "other_")):
            sets = self._linkable.toDF(key, f"{prefix}size", f"{prefix}tokens")
            joined_df = joined_df.join(
                Lookup(pairs.select(key).distinct(), [key]).join(sets), key
            )
        size = F.col("size")
        other_size = F.col("other_size")
        overlap = F.col("overlap")
        n_shared = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
        return (
            joined_df.select(
                "*", with_pushdown_barrier(F.struct(n_shared.alias("overlap")))
            )
            .filter(self.similarity.holds(overlap, size, other_size))
            .select(
                *pairs.columns,
                (overlap / (size + other_size - overlap)).alias("jaccard"),
            )
        )


def _shingle_sets(similarity: Similarity, block: Block) -> list[np.ndarray]:
    words = TokenizedTexts(block.texts, lower=True)
    hashes = words.hashes()
    length = similarity.shingle_words
    shingles = ngram_hashes(hashes, length)
    return [
        (
            distinct(shingles[start : start + count - length + 1])
            if count >= length
            else ngram_hashes(hashes[start : start + count], count)[:1]
        )
        for start, count in zip(words.bounds.tolist(), words.counts.tolist())
    ]


def _all_shingles(similarity: Similarity, block: Block) -> np.ndarray:
    return np.concatenate(_shingle_sets(similarity, block))


def _ordered_sets(
    similarity: Similarity, block: Block, count_of: CountLookup
) -> pa.Table:
    """Return each non-empty set's size and its sorted shared tokens (null if too few to match)."""
    sets = _shingle_sets(similarity, block)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    counts = count_of(shingles)
    shared = np.flatnonzero(counts > 1)
    text_ids = segment_ids_from_sizes(sizes)[shared]
    classes = np.rint(_CLASSES_PER_DOUBLING * np.log2(counts[shared])).astype(np.int64)
    tokens = classes << _HASH_BITS | (shingles[shared] >> (64 - _HASH_BITS)).astype(
        np.int64
    )

    n_shared = np.bincount(text_ids, minlength=len(sets))
    candidate_mask = n_shared >= similarity.least_overlap(sizes)
    sorted_tokens = [
        np.sort(text_tokens) if is_candidate else None
        for text_tokens, is_candidate in zip(
            np.split(tokens, np.cumsum(n_shared)[:-1]), candidate_mask
        )
    ]
    # The text with the most frequent shingles is closest to the source of its near-duplicates.
    centrality = (
        _CENTRALITY_STEPS
        * np.bincount(text_ids, classes, len(sets))
        // np.maximum(sizes, 1)
    )
    inv_centrality = (
        2 ** (63 - _BLOCK_BITS - _TEXT_BITS) - 1 - centrality.astype(np.int64)
    )
    columns = {
        "node": (inv_centrality << _BLOCK_BITS | block.number) << _TEXT_BITS
        | np.arange(len(sets)),
        "digest": block.digests(),
        "first_id": block.first_ids,
        "copies": block.copies,
        "size": sizes,
        "tokens": pa.array(sorted_tokens, pa.list_(pa.int64())),
    }
    return pa.table(columns).filter(sizes > 0)


def _build_prefix_postings(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one posting per prefix token, describing the suffix of ``rest`` tokens starting at it.

    The suffix sketch hashes tokens into 256 buckets and stores one parity bit per bucket.
    ``previous`` is the preceding token, or 0 if there is none.
    """
    for batch in batches:
        for chunk_slice in chunk_slices(batch["size"].to_numpy(), _TOKENS_PER_CHUNK):
            sets = batch[chunk_slice]
            tokens, n_shared = from_list_array(sets["tokens"])
            sizes = sets["size"].to_numpy()
            offsets = offsets_from_sizes(n_shared)
            prefix_sizes = n_shared - similarity.least_overlap(sizes) + 1
            positions = concat_ranges(offsets[:-1], prefix_sizes)
            set_ids = segment_ids_from_sizes(prefix_sizes)
            ends = offsets[1:][set_ids]
            postings = {
                "token": tokens[positions],
                "node": sets["node"].take(set_ids),
                "size": sizes[set_ids],
                "rest": ends - positions,
                "previous": np.where(
                    positions > offsets[set_ids], tokens[positions - 1], 0
                ),
            }
            bits = 1 << (tokens & 63)
            parts = (tokens >> 6) % len(_SKETCH_COLUMNS)
            for part, name in enumerate(_SKETCH_COLUMNS):
                parity = np.bitwise_xor.accumulate(
                    np.append(0, np.where(parts == part, bits, 0))
                )
                postings[name] = parity[ends] ^ parity[positions]
            yield pa.record_batch(postings)
