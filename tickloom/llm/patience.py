"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the ``(text position, template position)`` pairs of aligned words in ascending order.

    Words that occur exactly once in both sequences are candidate anchors, and their longest
    increasing subsequence is aligned. In each gap between anchors, matching words adjacent to the
    anchors are paired first. The process then repeats on the remainder, where more words are unique.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        while (
            text_range
            and template_range
            and template_range.start > 0
            and text[text_range[0]] == template[template_range[0]]
        ):
            pairs.append((text_range[0], template_range[0]))
            text_range = text_range[1:]
            template_range = template_range[1:]
        has_right_anchor = template_range.stop < len(template)
        while (
            text_range
            and template_range
            and has_right_anchor
            and text[text_range[-1]] == template[template_range[-1]]
        ):
            pairs.append((text_range[-1], template_range[-1]))
            text_range = text_range[:-1]
            template_range = template_range[:-1]
        if not text_range or not template_range:
            continue

        text_positions, template_positions = _unique_word_positions(
            text, text_range
        ), _unique_word_positions(template, template_range)
        candidates = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        if anchors := longest_increasing(candidates):
            pairs += anchors
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            for (text_lo, template_lo), (text_hi, template_hi) in itertools.pairwise(
                boundaries
            ):
                gaps.append(
                    (range(text_lo + 1, text_hi), range(template_lo + 1, template_hi))
                )
    return sorted(pairs)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by second value, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    seen: dict[str, int | None] = {}
    for pos in positions:
        seen[words[pos]] = None if words[pos] in seen else pos
    return {word: pos for word, pos in seen.items() if pos is not None}
