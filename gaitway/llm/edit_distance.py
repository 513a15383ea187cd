"""Levenshtein distance in linear memory, using Myers's bit-parallel algorithm."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import repeat
from operator import eq

_STRIP_SIZE = 4096


def is_within_edit_distance(
    source: Sequence[Hashable],
    target: Sequence[Hashable],
    max_edits: float,
    strip_size: int = _STRIP_SIZE,
) -> bool:
    """Return whether the edit distance between two sequences is at most ``max_edits``.

    Most pairs are resolved by linear-time bounds: greedy alignment, position-wise matches, multiset overlap or, for
    long sequences, the sum of chunk-wise edit distances.
    """
    if _greedy_upper_bound(source, target, max_edits) <= max_edits:
        return True
    max_len = max(len(source), len(target))
    if any(
        max_len - sum(map(eq, iterate(source), iterate(target))) <= max_edits
        for iterate in (iter, reversed)
    ):
        return True
    source_counts = Counter(source)
    target_counts = Counter(target)
    if (
        max_len
        - sum(
            map(
                min,
                source_counts.values(),
                map(target_counts.get, source_counts, repeat(0)),
            )
        )
        > max_edits
    ):
        return False
    n_chunks = len(source) // strip_size + 1

    def get_chunk(items: Sequence[Hashable], chunk_idx: int) -> Sequence[Hashable]:
        return items[
            len(items)
            * chunk_idx
            // n_chunks : len(items)
            * (chunk_idx + 1)
            // n_chunks
        ]

    if (
        n_chunks > 1
        and sum(
            edit_distance(get_chunk(source, i), get_chunk(target, i))
            for i in range(n_chunks)
        )
        <= max_edits
    ):
        return True
    return edit_distance(source, target, strip_size) <= max_edits


def _greedy_upper_bound(
    source: Sequence[Hashable], target: Sequence[Hashable], max_edits: float
) -> int:
    """Return an upper bound on the distance, greedily realigning at each mismatch until ``max_edits`` is exceeded."""
    i = j = edits = 0
    source_len, target_len = len(source), len(target)
    while i < source_len and j < target_len and edits <= max_edits:
        if source[i] == target[j]:
            i, j = i + 1, j + 1
            continue
        moves = (i + 1, j + 1), (i + 1, j), (i, j + 1)
        i, j = next(
            (
                (a, b)
                for n in (2, 1)
                for a, b in moves
                if source[a : a + n] == target[b : b + n]
            ),
            moves[0],
        )
        edits += 1
    return edits + max(source_len - i, target_len - j)


def edit_distance(
    source: Sequence[Hashable],
    target: Sequence[Hashable],
    strip_size: int = _STRIP_SIZE,
) -> int:
    """Return the exact edit distance, computing the DP matrix in horizontal strips with bit-parallel columns."""
    deltas = [1] * len(target)
    for start in range(0, len(source), strip_size):
        deltas = _compute_strip_deltas(
            source[start : start + strip_size], target, deltas
        )
    return len(source) + sum(deltas)


def _compute_strip_deltas(
    rows: Sequence[Hashable], columns: Sequence[Hashable], prev_deltas: list[int]
) -> list[int]:
    """Return the horizontal deltas of a strip's last row, given those of the row above the strip."""
    match_masks: dict[Hashable, int] = {}
    for position, item in enumerate(rows):
        match_masks[item] = match_masks.get(item, 0) | 1 << position
    full_mask = (1 << len(rows)) - 1
    last_bit = len(rows) - 1
    vert_pos, vert_neg, deltas = full_mask, 0, []
    for item, prev_delta in zip(columns, prev_deltas):
        zero_cost = match_masks.get(item, 0) | vert_neg | (prev_delta < 0)
        diag_zero = (
            ((zero_cost & vert_pos) + vert_pos) ^ vert_pos | zero_cost
        ) & full_mask
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ full_mask
        horiz_neg = diag_zero & vert_pos
        deltas.append((horiz_pos >> last_bit) - (horiz_neg >> last_bit))
        horiz_pos = horiz_pos << 1 | (prev_delta > 0)
        horiz_neg = horiz_neg << 1 | (prev_delta < 0)
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos
    return deltas
