"""Threshold retrieval with block-max WAND, vectorised over a batch of queries.

Posting lists are split into blocks at the same entry IDs for all terms (Ding and Suel, 2011;
Dimopoulos, Nepomnyachiy and Suel, 2013). A query skips every range of entries in which its terms'
block maxima cannot reach the threshold. In the other ranges, WAND moves the term cursors from pivot
to pivot and scores only the entries whose upper bound reaches the threshold. Pruning is lossless.
"""

import numpy as np

from skyledger.llm.arrays import (
    offsets_from_sizes,
    find_in_sorted,
    segment_ids_from_sizes,
    chunk_slices,
    concat_ranges,
    find_runs,
)

ENTRIES_PER_BLOCK = 16

# Fraction of the threshold that the prefilter assumes each entry's lowest-impact terms contribute.
_WEAK_SHARE = 0.25
_EPSILON = 1e-9
_CELLS_PER_CHUNK = 2**20


class BlockMaxIndex:
    """An inverted index that scores each entry as the sum of its impacts for the query terms."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        """Build the index from postings of term hash, zero-based entry ID and impact score."""
        self.threshold = threshold - _EPSILON
        self.vocabulary, terms = np.unique(terms, return_inverse=True)
        self.n_ranges = int(entries.max()) // ENTRIES_PER_BLOCK + 1
        # Pack term and entry into a composite sort key whose high-order bits identify the block.
        keys = terms * (self.n_ranges * ENTRIES_PER_BLOCK) + entries
        order = np.argsort(keys)
        self.keys = keys[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.block_starts, sizes = find_runs(self.keys // ENTRIES_PER_BLOCK)
        self.block_ends = self.block_starts + sizes
        self.blocks = self.keys[self.block_starts] // ENTRIES_PER_BLOCK
        self.block_maxima = np.maximum.reduceat(self.impacts, self.block_starts)
        self.first_blocks, self.block_counts = find_runs(self.blocks // self.n_ranges)

        # Stop words have a block in every range but little impact, so the prefilter omits them.
        order = np.lexsort((self.impacts, self.entries))
        strong_impacts = self.impacts.copy()
        cumulative_impacts = _segmented_cumsum(
            self.impacts[order], find_runs(self.entries[order])[1]
        )
        strong_impacts[order[cumulative_impacts <= _WEAK_SHARE * self.threshold]] = 0
        maxima = np.maximum.reduceat(strong_impacts, self.block_starts)
        self.strong_maxima = maxima[maxima > 0]
        terms, self.strong_ranges = np.divmod(self.blocks[maxima > 0], self.n_ranges)
        self.strong_counts = np.bincount(terms, minlength=len(self.vocabulary))
        self.strong_starts = offsets_from_sizes(self.strong_counts)

    def retrieve(self, terms: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return ``(query, entry, score)`` arrays for all scores that reach the threshold.

        Query ``i`` consists of the next ``sizes[i]`` terms, as distinct indices into ``vocabulary``.
        """
        offsets = offsets_from_sizes(sizes)
        query_costs = (
            np.diff(offsets_from_sizes(self.block_counts[terms])[offsets])
            + self.n_ranges
        )
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for chunk in chunk_slices(query_costs, _CELLS_PER_CHUNK):
            chunk_terms = terms[offsets[chunk.start] : offsets[chunk.stop]]
            candidate_cells = self._live_cells(chunk_terms, sizes[chunk])
            # Enumerating the terms' blocks bounds memory by the index size, even for long queries.
            counts = self.block_counts[chunk_terms]
            blocks = concat_ranges(self.first_blocks[chunk_terms], counts)
            cells = np.repeat(
                segment_ids_from_sizes(sizes[chunk]) * self.n_ranges, counts
            )
            matched, search_ids = find_in_sorted(
                candidate_cells, cells + self.blocks[blocks] % self.n_ranges
            )
            query_ids = chunk.start + candidate_cells // self.n_ranges
            hits += [
                (query_ids[hit], *rest)
                for hit, *rest in self._wand(search_ids, blocks[matched])
            ]
        return tuple(map(np.concatenate, zip(*hits)))

    def _live_cells(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return ``query * n_ranges + range`` for each pair that passes the block-max prefilter."""
        counts = self.strong_counts[terms]
        blocks = concat_ranges(self.strong_starts[terms], counts)
        cells = (
            np.repeat(segment_ids_from_sizes(sizes) * self.n_ranges, counts)
            + self.strong_ranges[blocks]
        )
        upper_bounds = np.bincount(cells, self.strong_maxima[blocks])
        return np.flatnonzero(upper_bounds >= (1 - _WEAK_SHARE) * self.threshold)

    def _wand(
        self, search_ids: np.ndarray, blocks: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Run all WAND searches to completion. Each search has a cursor in one block per term."""
        hits = []
        cursors = self.block_starts[blocks]
        while len(cursors):
            order = np.lexsort((self.entries[cursors], search_ids))
            search_ids = search_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self.entries[cursors]
            starts, sizes = find_runs(search_ids)

            # Entries before the pivot cannot reach the threshold; a search with no pivot terminates.
            reaches_threshold = (
                _segmented_cumsum(self.block_maxima[blocks], sizes) >= self.threshold
            )
            sentinel = self.n_ranges * ENTRIES_PER_BLOCK
            pivots = np.minimum.reduceat(
                np.where(reaches_threshold, entries, sentinel), starts
            )
            on_pivot = entries == np.repeat(pivots, sizes)
            is_aligned = on_pivot[starts]
            scores = np.add.reduceat(self.impacts[cursors] * on_pivot, starts)
            is_hit = is_aligned & (scores >= self.threshold)
            hits.append((search_ids[starts][is_hit], pivots[is_hit], scores[is_hit]))

            skip = np.maximum(np.repeat(pivots + is_aligned, sizes) - entries, 0)
            cursors = np.searchsorted(self.keys, self.keys[cursors] + skip)
            is_active = cursors < self.block_ends[blocks]
            search_ids = search_ids[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
        return hits


def _segmented_cumsum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum within each segment of a flat array."""
    sums = np.cumsum(values)
    return sums - np.repeat((sums - values)[offsets_from_sizes(sizes)[:-1]], sizes)
