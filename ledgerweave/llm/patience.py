"""Align two sequences of line hashes using patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Lines = Sequence[Hashable]


def patience_diff(new_lines: Lines, old_lines: Lines) -> dict[int, int]:
    """Map indices in ``new_lines`` to those of matching lines in ``old_lines``, preserving order.

    Lines that occur exactly once on each side are anchors. The longest common subsequence of
    anchors is matched, and the gaps between them are aligned in the same way.
    """
    matches = {}
    gaps = [(range(len(new_lines)), range(len(old_lines)))]
    while gaps:
        new_range, old_range = gaps.pop()
        for edge, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                new_range
                and old_range
                and new_lines[new_range[edge]] == old_lines[old_range[edge]]
            ):
                matches[new_range[edge]] = old_range[edge]
                new_range = new_range[rest]
                old_range = old_range[rest]
        if not new_range or not old_range:
            continue
        old_unique = _index_unique_lines(old_lines, old_range)
        new_unique = _index_unique_lines(new_lines, new_range).items()
        anchors = _longest_increasing_subsequence(
            [(i, old_unique[line]) for line, i in new_unique if line in old_unique]
        )
        if anchors:
            matches.update(anchors)
            bounds = [
                (new_range.start - 1, old_range.start - 1),
                *anchors,
                (new_range.stop, old_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return matches


def align_with_moves(new_lines: Lines, old_lines: Lines) -> dict[int, int]:
    """Run ``patience_diff``, then match the moved or duplicated blocks that it skips."""
    matches = patience_diff(new_lines, old_lines)
    if len(matches) == len(new_lines):
        return matches
    counts = Counter(old_lines)
    first_index = {old_lines[j]: j for j in reversed(range(len(old_lines)))}
    unmatched = [
        i for i, line in enumerate(new_lines) if i not in matches and line in counts
    ]
    for seed in sorted(unmatched, key=lambda i: counts[new_lines[i]]):
        if seed in matches:
            continue
        offset = first_index[new_lines[seed]] - seed
        for scan_range in (range(seed, len(new_lines)), range(seed - 1, -1, -1)):
            for i in scan_range:
                if i in matches or not 0 <= i + offset < len(old_lines):
                    break
                if new_lines[i] != old_lines[i + offset]:
                    break
                matches[i] = i + offset
    return matches


def _index_unique_lines(lines: Lines, line_range: range) -> dict[Hashable, int]:
    counts = Counter(lines[line_range.start : line_range.stop])
    return {lines[i]: i for i in line_range if counts[lines[i]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    result, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        result.append(pair)
    return result[::-1]
