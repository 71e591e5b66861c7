"""Patience diff: aligning two sequences on the elements that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def align(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return the (old, new) index pairs of matched elements, ascending in both indices.

    The common prefix and suffix are matched first. The longest common subsequence of unique elements then
    provides the anchors, and the gaps between anchors are aligned in the same way.
    """
    matches = []
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        old_range, new_range = gaps.pop()
        while old_range and new_range and old[old_range[0]] == new[new_range[0]]:
            matches.append((old_range[0], new_range[0]))
            old_range = old_range[1:]
            new_range = new_range[1:]
        while old_range and new_range and old[old_range[-1]] == new[new_range[-1]]:
            matches.append((old_range[-1], new_range[-1]))
            old_range = old_range[:-1]
            new_range = new_range[:-1]
        old_unique, new_unique = _unique_positions(old, old_range), _unique_positions(
            new, new_range
        )
        anchors = _longest_increasing_subsequence(
            [
                (i, new_unique[element])
                for element, i in old_unique.items()
                if element in new_unique
            ]
        )
        if anchors:
            matches += anchors
            bounds = [
                (old_range.start - 1, new_range.start - 1),
                *anchors,
                (old_range.stop, new_range.stop),
            ]
            subranges = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:], strict=False)
            )
            gaps += filter(all, subranges)
    return sorted(matches)


def common_blocks(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[range]:
    """Return the index ranges of `new` that align with a contiguous range of `old`."""
    blocks: list[range] = []
    expected = None
    for old_index, new_index in align(old, new):
        start = blocks.pop().start if (old_index, new_index) == expected else new_index
        blocks.append(range(start, new_index + 1))
        expected = (old_index + 1, new_index + 1)
    return blocks


def _unique_positions(
    elements: Sequence[Hashable], indices: range
) -> dict[Hashable, int]:
    seen: dict[Hashable, int] = {}
    for i in indices:
        seen[elements[i]] = -1 if elements[i] in seen else i
    return {element: i for element, i in seen.items() if i >= 0}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of `pairs` that increases in the second element, using patience sorting.

    `pairs` must already be sorted by the first element.
    """
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
