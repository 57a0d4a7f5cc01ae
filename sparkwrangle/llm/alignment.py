"""Seed-and-extend alignment of a text with a benchmark item, used to decide whether a shared n-gram is a leak."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from sparkwrangle.llm.templates import LITERAL, NUMBER, UNIT, SlotWords

# Matching tokens required to resume an alignment after a short gap. Longer gaps require a full window.
_MIN_RESYNC_TOKENS = 3

# An aligned token's (position in the item, position in the text).
Pair = tuple[int, int]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting benchmark leakage.

    A leak must align ``min_tokens`` of an item's distinctive tokens, or the fraction ``min_share`` of them if that is
    fewer. Wording shared by more than ``max_sharing`` items, such as an instruction, isn't distinctive. A templated
    item with no distinctive tokens must match in full, except for boilerplate shared by far more items.

    Items shorter than ``window`` tokens must match in full, and those shorter than ``min_item_tokens`` are too generic
    to indicate a leak. At least ``min_consistency`` of the aligned slots must be filled consistently. Matching slots
    alone isn't sufficient, so the alignment must also contain at least half a window of the item's words.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_item_tokens: int = 5
    min_consistency: float = 0.85
    max_sharing: int = 3
    words: SlotWords = field(default_factory=SlotWords)

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window or self.max_sharing < 1:
            raise ValueError(
                "min_item_tokens must be from 1 to window, and max_sharing at least 1"
            )


class Passage(NamedTuple):
    kinds: Sequence[int]
    values: Sequence[int]

    def canonical(self) -> list[int]:
        return [
            value if kind == LITERAL else kind
            for kind, value in zip(self.kinds, self.values)
        ]


def _match_length(
    item: list[int], text: list[int], item_pos: int, text_pos: int
) -> int:
    """Count consecutive matching tokens starting at the given positions."""
    length = 0
    max_length = min(len(item) - item_pos, len(text) - text_pos)
    while length < max_length and item[item_pos + length] == text[text_pos + length]:
        length += 1
    return length


def _find_resync_point(
    item: list[int],
    text: list[int],
    item_pos: int,
    text_pos: int,
    reach: int,
    window: int,
) -> Pair | None:
    """Find the nearest positions, at most ``reach`` tokens ahead, where the item and the text match again."""
    text_offsets = defaultdict(list)
    for text_gap, token in enumerate(text[text_pos : text_pos + reach + 1]):
        text_offsets[token].append(text_gap)
    gaps = [
        (i, j)
        for i, token in enumerate(item[item_pos : item_pos + reach + 1])
        for j in text_offsets[token]
    ]
    for item_gap, text_gap in sorted(gaps, key=sum):
        gap = max(item_gap, text_gap)
        remaining = len(item) - item_pos - item_gap
        min_length = _MIN_RESYNC_TOKENS if gap <= window else window
        length = _match_length(item, text, item_pos + item_gap, text_pos + text_gap)
        if length >= min_length or length == remaining >= gap:
            return item_pos + item_gap, text_pos + text_gap
    return None


def _matching_runs(
    item: list[int], text: list[int], start: Pair | None, window: int
) -> Iterator[list[Pair]]:
    """Yield runs of matching tokens from ``start``. The maximum gap grows with the number of tokens matched."""
    max_gap = 2 * window
    while start:
        (item_pos, text_pos), length = start, _match_length(item, text, *start)
        yield [(item_pos + offset, text_pos + offset) for offset in range(length)]
        max_gap += length
        start = _find_resync_point(
            item, text, item_pos + length, text_pos + length, max_gap, window
        )


def align_from_seeds(
    item: list[int], text: list[int], seeds: Iterable[Pair], window: int
) -> Iterator[list[Pair]]:
    """Yield each seed's ungapped alignment, followed by its gapped extension in both directions, if any.

    The ungapped alignment is yielded separately so that an unrelated run with different slot values can't mask a leak.
    """
    seen: set[Pair] = set()
    for item_pos, text_pos in sorted(seeds):
        if (item_pos, text_pos) not in seen:
            right_runs = list(_matching_runs(item, text, (item_pos, text_pos), window))
            reversed_runs = _matching_runs(
                item[::-1],
                text[::-1],
                (len(item) - item_pos, len(text) - text_pos),
                window,
            )
            left_runs = [
                [(len(item) - 1 - i, len(text) - 1 - j) for i, j in run]
                for run in reversed_runs
            ]
            seen.update(left_runs[0], right_runs[0])
            yield left_runs[0] + right_runs[0]
            if len(left_runs) + len(right_runs) > 2:
                yield [pair for run in left_runs + right_runs for pair in run]


def _slot_consistency(bindings: list[tuple[int, int, int]]) -> float:
    """Return the fraction of slot bindings that don't conflict with another.

    Two different numbers mapping to the same value isn't a conflict, since that can happen by chance.
    """
    non_numeric = {binding for binding in bindings if binding[0] != NUMBER}
    n_one_to_many = len(set(bindings)) - len(
        {(kind, item_value) for kind, item_value, _ in bindings}
    )
    n_many_to_one = len(non_numeric) - len(
        {(kind, text_value) for kind, _, text_value in non_numeric}
    )
    return max(1 - (n_one_to_many + n_many_to_one) / max(len(bindings), 1), 0)


def find_best_leak(
    item: Passage,
    window_freqs: Sequence[int],
    text: Passage,
    seeds: Iterable[Pair],
    rule: LeakRule,
) -> tuple[float, int] | None:
    """Return the item coverage and number of changed slots for the highest-coverage leak, or None if there is no leak.

    Ties are broken by fewest changed slots. ``window_freqs`` gives, for each of the item's windows, the number of
    benchmark items that contain it.
    """
    item_len = len(item.kinds)
    window_size = len(item.kinds) - len(window_freqs) + 1
    token_freqs = [
        max(window_freqs[max(i - window_size + 1, 0) : i + 1]) for i in range(item_len)
    ]
    is_templated = min(token_freqs) > rule.max_sharing
    max_freq = 2 * min(token_freqs) - 1 if is_templated else rule.max_sharing
    distinctive = {i for i in range(item_len) if token_freqs[i] <= max_freq}
    min_matches = (
        len(distinctive)
        if is_templated
        else min(rule.min_tokens, rule.min_share * len(distinctive) - 1e-9)
    )

    leaks = []
    for alignment in align_from_seeds(
        item.canonical(), text.canonical(), seeds, rule.window
    ):
        slots = [
            (item.kinds[i], item.values[i], text.values[j])
            for i, j in alignment
            if item.kinds[i] != LITERAL
        ]
        n_words = len(alignment) - sum(
            kind != UNIT or item_value != text_value
            for kind, item_value, text_value in slots
        )
        has_min_overlap = (
            sum(i in distinctive for i, _ in alignment) >= min_matches
            and 2 * n_words >= window_size
        )
        if has_min_overlap and _slot_consistency(slots) >= rule.min_consistency:
            leaks.append(
                (
                    len(alignment) / item_len,
                    sum(
                        item_value != text_value for _, item_value, text_value in slots
                    ),
                )
            )
    return max(leaks, key=lambda leak: (leak[0], -leak[1]), default=None)
