"""Detect benchmark items in documents as exact copies, near-duplicates or verbatim excerpts.

Each word shingle in a document is looked up in an index of item shingles. The total weight of a passage's hits gives
an upper bound on its similarity to an item, and passages not pruned by this bound are compared exactly. Excerpts are
looked up by prefix and verified word by word. Neither search has false negatives.

The benchmark is broadcast in size-limited shards, each requiring one corpus scan. Documents are not shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    normalize_bytes,
    concat_ranges,
    run_starts,
    span_hashes,
    word_spans,
)
from gaitway.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    Columns,
    map_batches,
    row_key,
    filter_by_row_keys,
    iter_slices,
    sanitized_text,
)
from gaitway.llm.staging import materialize, workspace
from gaitway.sources.tables import empty_table

_MATCH_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, doc_id long, item_id long, similarity double, first_word long"
)
_SLOT_BITS = 22


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and the size (in characters) of each broadcast benchmark shard.

    An excerpt is any ``run_words`` consecutive words of an item, or a full line with at least ``line_words`` words.
    Shorter spans are too likely to match by chance.
    """

    shingle_words: int = 3
    min_similarity: float = 0.5
    run_words: int = 13
    line_words: int = 8
    shard_size: int = 2 << 20


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` for each matching document-item pair.

    An item matches if a passage of the same length meets the similarity threshold, or if the document contains an
    excerpt of it. Case and punctuation are ignored. ``similarity`` is the Jaccard similarity, weighted by shingle
    length, between the word shingles of the full item and the best passage, which starts at ``first_word`` (ties go
    to the earliest). For an excerpt, the passage is aligned to the full item, so its similarity may be low. Texts and
    items that are null or have no words never match, and an item shorter than a shingle must appear in full. Null ids
    are treated as ordinary values, duplicate rows count once, and other columns are ignored.
    """
    return _compute_matches(docs_df, benchmark_df, search).drop(*ROW_KEY)


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and best match (see ``find_benchmark_matches``)."""
    best_match = F.min_by(
        F.struct("item_id", "similarity", "first_word"),
        F.struct(-F.col("similarity"), "item_id"),
    )
    summary_df = (
        _compute_matches(docs_df, benchmark_df, search)
        .groupBy(ROW_KEY)
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return (
        docs_df.select("doc_id", *row_key())
        .join(summary_df, ROW_KEY, "left")
        .select(
            "doc_id", F.isnotnull("n_items").alias("contaminated"), "n_items", "best.*"
        )
        .fillna({"n_items": 0})
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches`` and return the rest unchanged."""
    return filter_by_row_keys(
        docs_df, _compute_matches(docs_df, benchmark_df, search), "left_anti"
    )


class HashIndex:
    """Finds all stored hashes equal to a query. A prefilter on the high bits rejects most queries early."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.occupied = np.zeros(1 << _SLOT_BITS, bool)
        self.occupied[hashes >> 64 - _SLOT_BITS] = True

    def equal(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored-hash indices of all matching pairs, in query order."""
        hits = np.flatnonzero(
            self.occupied.take((queries >> 64 - _SLOT_BITS).view(np.int64))
        )
        starts, ends = (
            np.searchsorted(self.hashes, queries[hits], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(hits, ends - starts),
            self.order[concat_ranges(starts, ends - starts)],
        )


class _Passages:
    """Normalised texts, indexed by word position."""

    def __init__(self, texts: pa.Array) -> None:
        normalized = normalize_bytes(texts)
        starts, self.ends = word_spans(normalized)
        self.data = normalized.values
        self.starts = starts.values
        self.words = RaggedArray(
            span_hashes(normalized.values, self.starts, self.ends), starts.offsets
        )

    def passage(self, text_idx: int, first_word: int, n_words: int) -> bytes:
        """Return ``n_words`` words from ``first_word``, which may be negative, clipped to the bounds of the text."""
        text_start, text_end = self.words.offsets[text_idx : text_idx + 2]
        last_word = min(text_start + first_word + n_words, text_end) - 1
        return self.data[
            self.starts[text_start + max(first_word, 0)] : self.ends[last_word]
        ].tobytes()

    def windows_in(
        self, index: HashIndex, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and entry index of each ``size``-word window found in ``index``."""
        windows = slice(0, max(len(self.starts) - size + 1, 0))
        starts, entry_idx = index.equal(
            span_hashes(self.words.values, windows, slice(size, None))
        )
        text_idx = self.words.owner_of(starts)
        in_bounds = starts + size <= self.words.offsets[text_idx + 1]
        return (
            text_idx[in_bounds],
            (starts - self.words.offsets[text_idx])[in_bounds],
            entry_idx[in_bounds],
        )


class _ShingleIndex:
    """An index of the selected items' shingles and their weights, deduplicated per item."""

    def __init__(self, items: _Passages, selected_idx: np.ndarray, size: int) -> None:
        self.size = size
        self.lengths = items.words.lengths
        counts = self.lengths[selected_idx] - size + 1
        starts = concat_ranges(items.words.offsets[selected_idx], counts)
        item_idx = np.repeat(selected_idx, counts)
        hashes = span_hashes(items.words.values, starts, starts + size)
        byte_offsets = lengths_to_offsets(items.ends - items.starts)
        weights = byte_offsets[starts + size] - byte_offsets[starts] + size - 1
        order = np.lexsort((item_idx, hashes))
        unique_idx = order[run_starts(hashes[order], item_idx[order])]
        self.index = HashIndex(hashes[unique_idx])
        self.items = item_idx[unique_idx]
        self.weights = weights[unique_idx]
        self.totals = np.bincount(item_idx, weights)

    def candidates(
        self, texts: _Passages, min_similarity: float
    ) -> Iterator[tuple[int, int, Iterator[tuple[float, int]]]]:
        """Yield the upper bounds and start positions of candidate passages per text and item, highest bound first.

        A passage's similarity is at most the total weight of its hits divided by the total weight of the item.
        """
        text_idx, positions, entry_idx = texts.windows_in(self.index, self.size)
        order = np.argsort(self.items[entry_idx], kind="stable")
        text_idx = text_idx[order]
        positions = positions[order]
        item_idx = self.items[entry_idx[order]]
        cum_weights = lengths_to_offsets(self.weights[entry_idx[order]])
        group_offsets = np.append(run_starts(item_idx, text_idx), len(text_idx))
        is_candidate = (
            np.diff(cum_weights[group_offsets])
            / self.totals[item_idx[group_offsets[:-1]]]
            >= min_similarity
        )
        for start, end in zip(
            group_offsets[:-1][is_candidate], group_offsets[1:][is_candidate]
        ):
            hits, max_offset = (
                positions[start:end],
                self.lengths[item_idx[start]] - self.size,
            )
            passage_starts = np.arange(hits[0] - max_offset, hits[-1] + 1)
            start_weights, end_weights = (
                cum_weights[start + np.searchsorted(hits, boundary)]
                for boundary in (passage_starts, passage_starts + max_offset + 1)
            )
            upper_bounds = np.minimum(
                (end_weights - start_weights) / self.totals[item_idx[start]], 1
            )
            ranked_idx = np.argsort(-upper_bounds, kind="stable")[
                : np.count_nonzero(upper_bounds >= min_similarity)
            ]
            yield int(text_idx[start]), int(item_idx[start]), zip(
                upper_bounds[ranked_idx].tolist(), passage_starts[ranked_idx].tolist()
            )


class _ExcerptIndex:
    """Item n-grams and short lines, deduplicated per item and indexed by a prefix of the minimum excerpt length."""

    def __init__(
        self, items: _Passages, lines: RaggedArray, search: SearchConfig
    ) -> None:
        self.items = items
        self.size = min(search.line_words, search.run_words)
        words = items.words
        ngram_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.lengths - search.run_words + 1, 0)
        )
        is_short_line = (lines.lengths >= search.line_words) & (
            lines.lengths < search.run_words
        )
        starts = np.concatenate([ngram_starts, lines.offsets[:-1][is_short_line]])
        ends = np.concatenate(
            [ngram_starts + search.run_words, lines.offsets[1:][is_short_line]]
        )
        hashes = span_hashes(words.values, starts, ends)
        item_idx = words.owner_of(starts)
        order = np.lexsort((item_idx, hashes))
        unique_idx = order[run_starts(hashes[order], item_idx[order])]
        self.index = HashIndex(
            span_hashes(
                words.values, starts[unique_idx], starts[unique_idx] + self.size
            )
        )
        self.entries = np.column_stack(
            [item_idx, starts - words.offsets[item_idx], ends - starts]
        )[unique_idx]

    def found(self, texts: _Passages) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and implied start position of the item for each excerpt match."""
        for text_idx, position, entry_idx in zip(
            *(column.tolist() for column in texts.windows_in(self.index, self.size))
        ):
            item_idx, start, n_words = self.entries[entry_idx].tolist()
            if (
                texts.passage(text_idx, position, n_words).split()
                == self.items.passage(item_idx, start, n_words).split()
            ):
                yield text_idx, item_idx, position - start


class _BenchmarkShard:
    """A shard of the benchmark with its shingle and excerpt indexes."""

    def __init__(self, texts: list[str], search: SearchConfig) -> None:
        self.search = search
        self.items = _Passages(pa.array(texts, pa.large_string()))
        self.lengths = self.items.words.lengths
        shingle_sizes = np.minimum(self.lengths, search.shingle_words)
        self.shingles = [
            _ShingleIndex(self.items, np.flatnonzero(shingle_sizes == n), n)
            for n in set(shingle_sizes.tolist()) - {0}
        ]
        lines = _Passages(
            pa.array(
                [line for text in texts for line in text.split("\n")], pa.large_string()
            )
        )
        self.excerpts = _ExcerptIndex(self.items, lines.words, search)
        # Cache scores because repetitive texts produce the same candidate passage many times.
        self.similarity = lru_cache(maxsize=1024)(self._similarity)

    def best_matches(
        self, texts: _Passages
    ) -> dict[tuple[int, int], tuple[float, int]]:
        """Return the best passage's similarity and negated start position for each matching text-item pair."""

        def score_passage(
            text_idx: int, item_idx: int, first_word: int
        ) -> tuple[float, int]:
            return self.similarity(
                item_idx, texts.passage(text_idx, first_word, self.lengths[item_idx])
            ), -max(first_word, 0)

        best_by_pair = {}
        min_similarity = self.search.min_similarity
        for text_idx, item_idx, first_word in set(self.excerpts.found(texts)):
            match = score_passage(text_idx, item_idx, first_word)
            best_by_pair[text_idx, item_idx] = max(
                match, best_by_pair.get((text_idx, item_idx), match)
            )
        for shingle_index in self.shingles:
            for text_idx, item_idx, passages in shingle_index.candidates(
                texts, min_similarity
            ):
                for upper_bound, first_word in passages:
                    if (text_idx, item_idx) in best_by_pair and (
                        upper_bound,
                        -max(first_word, 0),
                    ) <= best_by_pair[text_idx, item_idx]:
                        break
                    if (match := score_passage(text_idx, item_idx, first_word))[
                        0
                    ] >= min_similarity:
                        best_by_pair[text_idx, item_idx] = max(
                            match, best_by_pair.get((text_idx, item_idx), match)
                        )
        return best_by_pair

    def _similarity(self, item_idx: int, passage: bytes) -> float:
        size = min(self.search.shingle_words, self.lengths[item_idx])
        item_weights = _shingle_weights(
            self.items.passage(item_idx, 0, self.lengths[item_idx]), size
        )
        passage_weights = _shingle_weights(passage, size)
        intersection = (item_weights & passage_weights).total()
        return intersection / (
            item_weights.total() + passage_weights.total() - intersection
        )


def _shingle_weights(passage: bytes, size: int) -> Counter:
    words, weights = passage.split(), Counter()
    for start in range(len(words) - size + 1):
        shingle = b" ".join(words[start : start + size])
        weights[shingle] += len(shingle)
    return weights


def _compute_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, search: SearchConfig
) -> DataFrame:
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        *row_key(), F.col("doc_id").cast("long"), sanitized_text()
    )
    matches_df = empty_table(spark, _MATCH_SCHEMA)
    with workspace(spark, "decontamination") as stage:
        for items in _iter_shards(benchmark_df, search.shard_size):
            broadcast_shard = spark.sparkContext.broadcast(items)
            matches_df = matches_df.union(
                stage(
                    map_batches(
                        texts_df, partial(_scan, broadcast_shard, search), _MATCH_SCHEMA
                    )
                )
            )
            broadcast_shard.destroy()
        best_match = F.max_by(
            F.struct("similarity", "first_word"),
            F.struct("similarity", -F.col("first_word")),
        )
        pairs_df = matches_df.groupBy(*ROW_KEY, "doc_id", "item_id").agg(
            best_match.alias("best")
        )
        return materialize(
            pairs_df.select(*ROW_KEY, "doc_id", "item_id", "best.*"),
            "benchmark-matches",
        )


def _iter_shards(
    benchmark_df: DataFrame, shard_size: int
) -> Iterator[list[tuple[int, str]]]:
    """Fetch items one partition at a time and yield shards that exceed ``shard_size`` by at most one item."""
    shard, size = [], 0
    for item_id, text in benchmark_df.select(
        F.col("item_id").cast("long"), sanitized_text()
    ).toLocalIterator():
        shard.append((item_id, text))
        size += len(text) + 1
        if size >= shard_size:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _scan(
    items: Broadcast, search: SearchConfig, batches: Batches
) -> Iterator[Columns]:
    item_ids, texts = zip(*items.value)
    shard = _BenchmarkShard(list(texts), search)
    for batch in iter_slices(batches):
        if matches := shard.best_matches(_Passages(batch["text"])):
            matched_rows = batch.select([*ROW_KEY, "doc_id"]).take(
                [text_idx for text_idx, _ in matches]
            )
            similarities, negated_positions = zip(*matches.values())
            yield *matched_rows.columns, [
                item_ids[item_idx] for _, item_idx in matches
            ], list(similarities), -np.array(negated_positions)
