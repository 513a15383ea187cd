"""MinHash LSH forest: per-tree labels and the expected recall at each prefix length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaitway.llm.arrays import (
    RaggedArray,
    mix_hashes,
    shingle_hashes,
    text_bytes,
    word_hashes,
)

# A label is a 64-bit integer with one byte per level, so sorting labels lays out a trie in depth-first order.
DEPTH, LEVEL_BITS = 8, 8


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters, including the similarity threshold and the minimum recall for the least similar link."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    trees: int = 48

    def __post_init__(self) -> None:
        if self.recall_at(self.threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.recall} at similarity {self.threshold}"
            )

    def recall_at(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts with this similarity share a ``depth``-level prefix in some tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(self, similarity: float) -> int:
        """Return the longest prefix length that meets the target recall at the given similarity."""
        return next(
            depth
            for depth in range(DEPTH, 0, -1)
            if self.recall_at(similarity, depth) >= self.recall
        )

    def shingles(self, words: RaggedArray) -> RaggedArray:
        return shingle_hashes(words, self.shingle_words)

    def labels(self, shingles: RaggedArray) -> np.ndarray:
        """Compute each text's label in each tree, using one MinHash byte per level. Every text must have shingles."""
        values = shingles.values.astype(np.uint32)
        starts = shingles.offsets[:-1]
        multipliers = (
            mix_hashes(np.arange(self.trees * DEPTH, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        return mix_hashes(minhashes.astype(np.uint64)).astype(np.uint8).view(np.uint64)


def lowercase_word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the hashes of each text's lower-cased words."""
    return word_hashes(text_bytes(pc.utf8_lower(texts)))


def common_prefix_depth(label_xor: np.ndarray) -> np.ndarray:
    """Return the number of leading levels on which two labels match, given their XOR."""
    return sum(
        (label_xor >> (LEVEL_BITS * level) == 0).astype(np.int32)
        for level in range(DEPTH)
    )
