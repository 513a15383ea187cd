"""Numpy building blocks for tasks: rows of unequal length, words, and hashes of spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15

_ASCII_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    _ASCII_PUNCTUATION, b" " * len(_ASCII_PUNCTUATION)
)
# UTF-8 lead byte, range of the second byte and length of Latin-1, general and CJK punctuation.
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length, stored end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Per row, the sum of an array that is aligned with the values."""
        totals = np.zeros(len(self), dtype)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(values, self.offsets[:-1][filled], dtype=dtype)
        return totals

    def where(self, chosen: np.ndarray) -> RaggedArray:
        """The same rows with only the chosen values."""
        kept = np.flatnonzero(chosen)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def without_empty_rows(self) -> RaggedArray:
        return RaggedArray(self.values, self.offsets[run_starts(self.offsets)])

    def distinct(self) -> RaggedArray:
        """Each row's hashes once, cut to their upper 40 bits and sorted."""
        pairs = np.sort(self.owners.astype(np.uint64) << 40 | self.values >> 24)
        pairs = pairs[run_starts(pairs)]
        return RaggedArray(
            pairs & ((1 << 40) - 1),
            np.searchsorted(pairs >> 40, np.arange(len(self) + 1, dtype=np.uint64)),
        )

    def as_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def as_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + length - 1`` of every range, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns takes a new value, the first included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of a string or binary column; a null has none."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of texts in lower case, with spaces in place of punctuation."""
    lowered = text_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(
        bytearray(lowered.values).translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    for lead, low, high, length in _MULTIBYTE_PUNCTUATION:
        found = np.flatnonzero(data == lead)
        found = found[(data[found + 1] >= low) & (data[found + 1] <= high)]
        data[found[:, None] + np.arange(length)] = ord(" ")
    return RaggedArray(data, lowered.offsets)


def word_spans(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Where each text's words start, and where they end. ASCII white space separates words."""
    inside = (texts.values != 32) & (texts.values - np.uint8(9) > 4)
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[texts.offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), ends


def word_hashes(texts: RaggedArray) -> RaggedArray:
    """Each text as the 64-bit hashes of its words."""
    starts, ends = word_spans(texts)
    return RaggedArray(span_hashes(texts.values, starts.values, ends), starts.offsets)


def shingle_hashes(words: RaggedArray, size: int) -> RaggedArray:
    """The hashes of each text's runs of ``size`` words. A shorter text is one shingle, unless it is empty."""
    widths = np.minimum(words.lengths, size)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return RaggedArray(
        span_hashes(words.values, starts, starts + np.repeat(widths, counts)),
        lengths_to_offsets(counts),
    )


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """64-bit hashes of spans of an unsigned array, which depend on a span's content but not on its place."""
    # Value i weighs base ** (i - n), so multiplying by base ** (n - start) moves a span to the origin.
    weights = np.full(len(values) + 1, _HASH_BASE, np.uint64)
    weights[0] = pow(_HASH_BASE, -len(values), 1 << 64)
    np.cumprod(weights, out=weights)
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.add(values, np.uint64(1), out=prefixes[1:])
    prefixes[1:] *= weights[:-1]
    np.cumsum(prefixes, out=prefixes)
    hashes = prefixes[ends] - prefixes[starts]
    hashes *= weights[::-1][starts]
    hashes *= pow(_HASH_BASE, len(values), 1 << 64)
    return mix_hashes(hashes)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` values."""
    return span_hashes(
        values, slice(0, max(len(values) - width + 1, 0)), slice(width, None)
    )


def mix_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values one to one, by the SplitMix64 finaliser. Each seed scatters them differently."""
    mixed = values + np.uint64(_HASH_BASE * (seed + 1) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed
