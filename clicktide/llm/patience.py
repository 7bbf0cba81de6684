"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def align(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return the position pairs of aligned matching words, in ascending order on both sides.

    Words that occur exactly once on each side are candidate anchors, and their longest common
    subsequence is matched. The gaps between anchors are aligned the same way, with uniqueness
    re-evaluated within each gap. A gap without anchors matches only its common prefix and suffix.
    """
    pairs = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_span, right_span = gaps.pop()
        if not (left_span and right_span):
            continue
        left_positions, right_positions = _unique_word_positions(
            left, left_span
        ), _unique_word_positions(right, right_span)
        candidates = [
            (left_positions[word], right_positions[word])
            for word in left_positions
            if word in right_positions
        ]
        anchors = longest_increasing_subsequence(candidates) or _match_prefix_or_suffix(
            left, right, left_span, right_span
        )
        if anchors:
            pairs += anchors
            starts = [(left_span.start - 1, right_span.start - 1), *anchors]
            for start, end in zip(
                starts, [*anchors, (left_span.stop, right_span.stop)], strict=True
            ):
                gaps.append((range(start[0] + 1, end[0]), range(start[1] + 1, end[1])))
    return sorted(pairs)


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], span: range) -> dict[str, int]:
    positions = {}
    for position in span:
        positions[words[position]] = None if words[position] in positions else position
    return {
        word: position for word, position in positions.items() if position is not None
    }


def _match_prefix_or_suffix(
    left: Sequence[str], right: Sequence[str], left_span: range, right_span: range
) -> list[Pair]:
    """Return the position pairs of a gap's common prefix, falling back to its common suffix."""
    for step in (1, -1):
        matches = []
        for left_index, right_index in zip(
            left_span[::step], right_span[::step], strict=False
        ):
            if left[left_index] != right[right_index]:
                break
            matches.append((left_index, right_index))
        if matches:
            return matches[::step]
    return []
