"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching items, increasing in both sequences.

    Unique common items in the same relative order are matched first as anchors, then the gaps
    between them are aligned the same way. A gap with no unique common items falls back to its
    common prefix and suffix, or failing that to matching items in order of occurrence.
    """
    aligned: list[Pair] = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_span, right_span = gaps.pop()
        if not left_span or not right_span:
            continue
        left_index, right_index = _index_positions(left, left_span), _index_positions(
            right, right_span
        )
        common = [
            (positions, right_index[item])
            for item, positions in left_index.items()
            if item in right_index
        ]
        unique = [(lhs[0], rhs[0]) for lhs, rhs in common if len(lhs) == len(rhs) == 1]
        anchors = (
            _longest_increasing_subsequence(unique)
            or _match_prefix_and_suffix(left, right, left_span, right_span)
            or _longest_increasing_subsequence(
                sorted(pair for lhs, rhs in common for pair in zip(lhs, rhs))
            )
        )
        if anchors:
            aligned += anchors
            boundaries = [
                (left_span.start - 1, right_span.start - 1),
                *anchors,
                (left_span.stop, right_span.stop),
            ]
            gaps += [
                (range(before[0] + 1, after[0]), range(before[1] + 1, after[1]))
                for before, after in zip(boundaries, boundaries[1:])
            ]
    return sorted(aligned)


def moved(
    left: Sequence[Hashable], right: Sequence[Hashable], aligned: list[Pair]
) -> list[Pair]:
    """Return the index pairs of equal items that the alignment missed because they were reordered."""
    left_index = _index_positions(
        left, sorted(set(range(len(left))) - {i for i, _ in aligned})
    )
    right_index = _index_positions(
        right, sorted(set(range(len(right))) - {j for _, j in aligned})
    )
    return [
        pair
        for item, positions in left_index.items()
        for pair in zip(positions, right_index[item])
    ]


def _index_positions(
    items: Sequence[Hashable], span: Iterable[int]
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for pos in span:
        positions[items[pos]].append(pos)
    return positions


def _match_prefix_and_suffix(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    left_span: range,
    right_span: range,
) -> list[Pair]:
    limit = min(len(left_span), len(right_span))
    n_prefix = next(
        (n for n in range(limit) if left[left_span[n]] != right[right_span[n]]), limit
    )
    n_suffix = next(
        (
            n
            for n in range(limit - n_prefix)
            if left[left_span[~n]] != right[right_span[~n]]
        ),
        limit - n_prefix,
    )
    return [
        (left_span[n], right_span[n]) for n in (*range(n_prefix), *range(-n_suffix, 0))
    ]


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence that increases in both indices, using patience sorting.

    ``pairs`` must be sorted by their first index.
    """
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]
