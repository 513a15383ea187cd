"""Line features for fuzzy deduplication: normalised words, blocking keys and sketches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gaitway.llm.arrays import (
    RaggedArray,
    mix_hashes,
    lengths_to_offsets,
    normalize_bytes,
    concat_ranges,
    run_starts,
    word_spans,
)

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_RUN_WORDS, _SLOT_BITS = 3, 20
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NGRAM_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
SKETCH_LONGS = 8
GRADE_BITS, GRADE_REACH = 7, 3


def normalize_lines(lines: pa.Array) -> RaggedArray:
    """Return lines as lower-cased bytes, with punctuation replaced by spaces and digits by zeros."""
    normalized = normalize_bytes(lines)
    return RaggedArray(
        np.frombuffer(normalized.values.tobytes().translate(_DIGITS_TO_ZERO), np.uint8),
        normalized.offsets,
    )


def hash_line_words(normalized: RaggedArray) -> RaggedArray:
    """Hash each word of the normalised lines to 64 bits. Words have no zero bytes, so eight bytes are read at a time."""
    starts, ends = word_spans(normalized)
    padded = np.concatenate([normalized.values, np.zeros(8, np.uint8)])
    longs = np.ndarray(len(normalized.values), "<u8", padded, strides=1)
    lengths = ends - starts.values
    hashes = longs[starts.values] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tails = longs[starts.values[word_indices] + byte_offsets] & _BYTE_PREFIX_MASKS.take(
        lengths[word_indices] - byte_offsets, mode="clip"
    )
    np.add.at(
        hashes,
        word_indices,
        mix_hashes(mix_hashes(tails) + byte_offsets.view(np.uint64)),
    )
    return RaggedArray(mix_hashes(hashes), starts.offsets)


def build_frequency_tables(words: np.ndarray) -> np.ndarray:
    """Build two fixed-size log-frequency tables, one for words and one for repeated n-grams."""
    ngrams, ngram_counts = np.unique(
        _ngram_hashes(words, _RUN_WORDS), return_counts=True
    )
    size = 1 << _SLOT_BITS
    counts = np.stack(
        [
            np.bincount(_slot_indices(words), minlength=size),
            np.bincount(_slot_indices(ngrams), ngram_counts - 1, size),
        ]
    )
    return (2 * np.log2(1 + counts)).astype(np.uint8)


def blocking_keys(
    words: RaggedArray, max_edit_ratio: float, frequency_tables: np.ndarray
) -> RaggedArray:
    """Return the hashes of each line's rarest word n-grams (prefix filtering).

    Two lines share a key if their edit distance is at most ``max_edit_ratio`` times the longer line's word count.

    N-grams may extend past the ends of a line. An edit changes at most ``n`` of them, so a line has at most
    ``n * max_edit_ratio`` n-grams per word that a similar line lacks. Taking one more than that total ensures that the
    keys include the rarest shared n-gram. This holds for any ``frequency_tables`` as long as all lines use the same
    ones; accurate tables reduce collisions between unrelated lines.
    """
    n = max(min(_RUN_WORDS, int(1 / max_edit_ratio)), 1)
    positions = np.arange(len(words.values)) + (words.owners + 1) * (n - 1)
    padded = np.zeros(len(positions) + (len(words) + 1) * (n - 1), np.uint64)
    (word_freqs, ngram_freqs), max_freq = frequency_tables, frequency_tables[0].max()
    word_scores = np.full(len(padded), max_freq, np.uint64)
    padded[positions], word_scores[positions] = (
        words.values,
        word_freqs[_slot_indices(words.values)],
    )
    ngrams = RaggedArray(
        _ngram_hashes(padded, n), lengths_to_offsets(words.lengths + n - 1)
    )
    ngram_scores = sum(
        word_scores[offset : offset + len(ngrams.values)] for offset in range(n)
    )
    # Fixed phrases are far more frequent than their words suggest, as are the outermost n-grams, which hold one word.
    ngram_scores += ngram_freqs[_slot_indices(ngrams.values)] * np.uint64(max_freq // 2)
    ngram_scores[np.append(ngrams.offsets[:-1], ngrams.offsets[1:] - 1)] += max_freq
    sort_keys = (
        ngrams.owners.view(np.uint64) << 32 | ngram_scores << 20 | ngrams.values >> 44
    )
    max_changed = np.minimum(
        (n * max_edit_ratio * words.lengths).astype(np.int64), ngrams.lengths - 1
    )
    return ngrams.where(
        sort_keys
        <= np.repeat(
            np.sort(sort_keys)[ngrams.offsets[:-1] + max_changed], ngrams.lengths
        )
    )


def length_buckets(lengths: np.ndarray, max_edit_ratio: float) -> np.ndarray:
    """Map lengths to log-scale buckets that fit in ``GRADE_BITS``, with similar lines at most ``GRADE_REACH`` apart."""
    buckets = (
        np.log(lengths) * GRADE_REACH / -np.log1p(-max_edit_ratio)
        if max_edit_ratio < 1
        else np.zeros(len(lengths))
    )
    return np.minimum(buckets, (1 << GRADE_BITS) - 1).astype(np.uint64)


def compute_sketches(words: RaggedArray) -> np.ndarray:
    """Compute a bitmap sketch for each line, as a row of longs in which each word occurrence sets one bit.

    A bit missing from another line's sketch means that line lacks the word or contains it fewer times.
    """
    occurrences = np.sort(
        words.owners.view(np.uint64) << _SLOT_BITS
        | _slot_indices(words.values).view(np.uint64)
    )
    starts = run_starts(occurrences)
    repeat_indices = np.arange(len(occurrences)) - np.repeat(
        starts, np.diff(starts, append=len(occurrences))
    )
    occurrence_hashes = mix_hashes(
        repeat_indices.view(np.uint64) << _SLOT_BITS
        | occurrences & (1 << _SLOT_BITS) - 1
    )
    bits = np.zeros((len(words), 64 * SKETCH_LONGS), bool)
    bits[
        (occurrences >> _SLOT_BITS).view(np.int64),
        _slot_indices(occurrence_hashes) % bits.shape[1],
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    hashes = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _NGRAM_HASH_MULTIPLIER
    return hashes


def _slot_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)
