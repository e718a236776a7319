"""Patience diff: align two sequences using values that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def find_common_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[range]:
    """Return the index ranges of ``later`` that align with contiguous blocks of ``earlier``."""
    indexed_matches = enumerate(align(earlier, later))
    blocks = groupby(
        indexed_matches, key=lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    )
    block_positions = ([pos for _, (_, pos) in block] for _, block in blocks)
    return [range(block[0], block[-1] + 1) for block in block_positions]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching values, ascending in both sequences.

    Match the common prefix and suffix first. Between them, match the longest common subsequence of values that are
    unique on both sides, then repeat for the gaps between those anchors.
    """
    matches = []
    gaps = [((0, 0), (len(left), len(right)))]
    while gaps:
        (left_start, right_start), (left_stop, right_stop) = gaps.pop()
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_stop - 1] == right[right_stop - 1]
        ):
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            matches.append((left_stop, right_stop))

        left_unique, right_unique = _unique_positions(
            left, left_start, left_stop
        ), _unique_positions(right, right_start, right_stop)
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[value])
                for value, pos in left_unique.items()
                if value in right_unique
            ]
        )
        if anchors:
            matches += anchors
            boundaries = [
                (left_start - 1, right_start - 1),
                *anchors,
                (left_stop, right_stop),
            ]
            gaps += [
                ((lower[0] + 1, lower[1] + 1), upper)
                for lower, upper in pairwise(boundaries)
            ]
    return sorted(matches)


def _unique_positions(
    values: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, stop):
        positions[values[pos]] = None if values[pos] in positions else pos
    return {value: pos for value, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence with increasing right indices by patience sorting. Expects left-index order."""
    pile_tops, predecessors = [], {}
    for match in matches:
        pile_idx = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile_idx - 1] if pile_idx else None
        pile_tops[pile_idx : pile_idx + 1] = [match]
    subsequence = []
    match = pile_tops[-1] if pile_tops else None
    while match:
        subsequence.append(match)
        match = predecessors[match]
    return subsequence[::-1]
