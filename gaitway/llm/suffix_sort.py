"""Merge sort for selected suffixes of a text, using prefix hashes for O(log n) comparisons."""

from __future__ import annotations

from itertools import count

import numpy as np

from gaitway.llm.arrays import run_starts

# The product of two residues fits in 63 bits.
PRIME = (1 << 31) - 1


class PrefixHashes:
    """Polynomial hashes, modulo a prime, of all prefixes of a byte array."""

    def __init__(self, data: np.ndarray, base: int, modulus: int) -> None:
        self.data = np.append(data, np.uint8(0))
        self.modulus = modulus
        self.powers = np.ones(len(data) + 1, np.int64)
        n_computed = 1
        while n_computed < len(self.powers):
            step = min(n_computed, len(self.powers) - n_computed)
            self.powers[n_computed : n_computed + step] = (
                self.powers[:step] * pow(base, n_computed, modulus) % modulus
            )
            n_computed += step
        self.prefixes = np.concatenate(
            ([0], np.cumsum(self.powers[:-1] * data % modulus))
        )

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Binary-search the longest common extension of each pair of offsets, up to ``limit`` bytes.

        Only hashes are compared, so a collision can overestimate the length.
        """
        match_length = np.zeros_like(limit)
        left_prefix = self.prefixes[left]
        right_prefix = self.prefixes[right]
        left_power = self.powers[left]
        right_power = self.powers[right]
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            length = np.minimum(match_length + (1 << bit), limit)
            # Each hash is scaled by the power at its own offset, so cross-multiply to make them comparable.
            left_hash = (
                (self.prefixes[left + length] - left_prefix)
                % self.modulus
                * right_power
            )
            right_hash = (
                (self.prefixes[right + length] - right_prefix)
                % self.modulus
                * left_power
            )
            match_length = np.where(
                (left_hash - right_hash) % self.modulus == 0, length, match_length
            )
        return match_length

    def compare(
        self, starts: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray
    ):
        """Return each suffix pair's common prefix length and a comparison value with the sign of left minus right."""
        lengths = [ends[side] - starts[side] for side in (left, right)]
        lcp = self.common_extension(starts[left], starts[right], np.minimum(*lengths))
        left_byte, right_byte = (
            np.where(lcp < length, self.data[starts[side] + lcp].astype(np.int64), -1)
            for side, length in zip((left, right), lengths)
        )
        return lcp, left_byte - right_byte


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    modulus: int = PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:end]`` within each run of equal bucket values.

    Returns the sort order and the LCP array: each string's longest common prefix length with its predecessor, or -1
    for the first in a bucket. Both are verified against the raw bytes. On a hash collision the sort is retried with
    a new base and ``PRIME``, so ``modulus`` applies only to the first attempt and affects cost, not results.
    """
    successor_idx = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(256, PRIME))
        hashes = PrefixHashes(data, base, PRIME if attempt else modulus)
        order = _merge_sort(hashes, starts, ends, buckets)
        previous = order[successor_idx - 1]
        current = order[successor_idx]
        lcp, sign = hashes.compare(starts, ends, previous, current)
        in_order = (sign < 0) | (starts[previous] + lcp == ends[previous])
        if in_order.all() and _verify_common_prefixes(
            data.tobytes(), starts[previous], starts[current], lcp
        ):
            lcp_array = np.full(len(order), -1)
            lcp_array[successor_idx] = lcp
            return order, lcp_array


def _merge_sort(
    hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Merge sort all buckets at once, bottom-up, binary-searching each right-run suffix's rank in the left run."""
    bounds = np.append(run_starts(buckets), len(buckets))
    order = np.arange(len(buckets))
    index_in_bucket = order - np.repeat(bounds[:-1], np.diff(bounds))
    for level in range(int(index_in_bucket.max(initial=0)).bit_length()):
        width = 1 << level
        right = np.flatnonzero(index_in_bucket & width)
        high = right - index_in_bucket[right] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = (
                hashes.compare(starts, ends, order[right[active]], order[middle])[1] < 0
            )
            high[active[is_less]], low[active[~is_less]] = (
                middle[is_less],
                middle[~is_less] + 1,
            )
        # Insert each right-run suffix just before the first greater suffix in the left run.
        sort_keys = 2 * np.arange(len(order)) + 1
        sort_keys[right] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
    return order


def _verify_common_prefixes(
    data: bytes, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
) -> bool:
    return all(
        data[a : a + n] == data[b : b + n]
        for a, b, n in zip(left.tolist(), right.tolist(), lengths.tolist())
    )
