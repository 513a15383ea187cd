"""Fuzzy line deduplication: keep only the first occurrence in each connected component of similar lines.

Identical normalised lines are collapsed first. Each distinct line is bucketed by its rarest word n-grams, using enough
blocking keys that two similar lines always share one, wherever the edits are. Buckets are split at length gaps too wide
for similar lines to span. Lines in a bucket are candidates unless their sketches prove that too many words differ.
Candidates are linked if their edit similarity reaches the threshold.

Buckets are not expanded to all pairs. Lines with no candidate in a bucket are dropped from it immediately. Each other
line is first verified against one pivot, which connects a large cluster of variants with one check per member. If large
clusters still share buckets, each line outside the largest cluster is verified against one representative of it, for as
long as that halves the pair count. Only candidates that remain in different clusters are then joined, in the largest
bucket they share, so the clusters match those of an all-pairs comparison.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_starts,
    span_hashes,
    text_bytes,
)
from gaitway.llm.components import connected_components
from gaitway.llm.edit_distance import is_within_edit_distance
from gaitway.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    Columns,
    map_batches,
    map_slices,
    aggregate_by_key,
    row_key,
    iter_slices,
    sanitized_text,
    with_computed_columns,
)
from gaitway.llm.lines import (
    GRADE_BITS,
    GRADE_REACH,
    SKETCH_LONGS,
    build_frequency_tables,
    hash_line_words,
    length_buckets,
    blocking_keys,
    normalize_lines,
    compute_sketches,
)
from gaitway.llm.staging import Stage, materialize, workspace

# Floating-point tolerance, so that a similarity equal to the threshold is not rejected due to rounding.
_EPSILON = 1e-9
# Up to this many pairs per member, joining against whole buckets is cheaper than a pass against representatives.
_PAIRS_PER_MEMBER = 4
_MAX_PIVOT_ATTEMPTS = 64
# Buckets up to this size are searched exhaustively within a task, in chunks of lines. Larger ones fall back to a join.
_SEARCHED_MEMBERS, _FORMS_AT_ONCE = 4096, 48
# Each line tracks this many of its largest buckets. A pair that shares none of them is at worst generated repeatedly.
_LEADING_BUCKETS = 8
# The sample is only used to estimate word frequencies. It affects performance, never the result.
_SAMPLE_TEXTS, _SAMPLE_CHARACTERS = 2000, 4096
_SKETCH_COLUMNS = [f"sketch_{i}" for i in range(SKETCH_LONGS)]
_FEATURE_COLUMNS = ["size", *_SKETCH_COLUMNS]
_FEATURE_SCHEMA = ", ".join(f"{name} long" for name in _FEATURE_COLUMNS)
_LINE_KEY = [*ROW_KEY, "line"]
_LINE_KEY_SCHEMA = f"{ROW_KEY_SCHEMA}, line int"
# Small records are packed for the shuffle. A hash's upper bits select a partition small enough to sort in memory.
# The lowest bits of a key hold the line's length bucket.
_ENTRY_DTYPE = np.dtype([("key", np.uint32), ("id", np.int64)])
_OCCURRENCE_DTYPE = np.dtype(
    [("id", np.int64), *((name, np.int64) for name in ROW_KEY), ("line", np.int32)]
)
_MEMBER_DTYPE = np.dtype([("bucket", np.int64), ("id", np.int64)])
_RECORD_DTYPES = (_ENTRY_DTYPE, _OCCURRENCE_DTYPE, _MEMBER_DTYPE)
_WORDS_PER_PART = 1 << 17
_ENTRIES_AT_ONCE = 1 << 20
_BYTES_PER_WORD, _UNPACKED_BYTES = 6, 1 << 22

# Record arrays, each paired with the hashes used to partition it.
_HashedRecords = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Threshold for treating two lines as near-duplicates.

    ``similarity`` is one minus the ratio of the word-level edit distance to the longer line's word count.
    """

    similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    @property
    def share(self) -> float:
        """Maximum number of edits per word of the longer line."""
        return 1 - self.similarity + _EPSILON


def dedup_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on ``\\n``. Case, punctuation, spacing and digit values are ignored. Lines without words are
    neither counted nor removed. The first occurrence is kept, ordered by ``doc_id`` (nulls last, ties broken by text
    hash) and line position. A null text becomes empty. Rows with the same id and text count as one document and get
    the same result. Other columns are preserved unless an output column replaces them.
    """
    texts = docs.select(*row_key(), sanitized_text())
    with workspace(docs.sparkSession, "line-dedup") as stage:
        total_bytes = (
            docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0]
            or 0
        )
        distinct_lines = _find_distinct_lines(
            texts, total_bytes // _BYTES_PER_WORD, likeness, stage
        )
        members, candidates = _find_candidates(distinct_lines, texts, likeness, stage)
        duplicates = _find_duplicate_positions(
            candidates, _cluster_lines(members, candidates, likeness, stage)
        )
        positions = distinct_lines.select(_LINE_KEY).unionByName(
            duplicates.toDF(*ROW_KEY, "outdone"), allowMissingColumns=True
        )
        retained_lines = F.array_except(
            F.collect_list("line"), F.collect_list("outdone")
        ).alias("staying")
        retained_lines = materialize(
            positions.repartition(*ROW_KEY).groupBy(ROW_KEY).agg(retained_lines),
            "staying-lines",
        )
    return with_computed_columns(
        docs,
        _remove_lines,
        "text string, n_lines long, n_removed long",
        facts=retained_lines,
    )


def _find_distinct_lines(
    texts: DataFrame, words: int, likeness: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return each distinct line's ``id``, first position and shared ``buckets``.

    Most blocking keys belong to a single line and are never materialised as rows.
    """
    sample = texts.select(F.substring("text", 1, _SAMPLE_CHARACTERS)).take(
        _SAMPLE_TEXTS
    )
    sample = hash_line_words(
        normalize_lines(pa.array([row[0] for row in sample], pa.string()))
    )
    frequency_tables = texts.sparkSession.sparkContext.broadcast(
        build_frequency_tables(sample.values)
    )
    n_partitions = words // _WORDS_PER_PART + 1
    by_key = _shuffle_packed_records(
        texts,
        partial(_extract_occurrences_and_keys, likeness, frequency_tables),
        n_partitions,
    )
    by_line_id = _shuffle_packed_records(by_key, _sieve, n_partitions)
    distinct_lines = stage(
        map_batches(
            by_line_id,
            _aggregate_distinct_lines,
            f"id long, {_LINE_KEY_SCHEMA}, buckets array<long>",
        )
    )
    frequency_tables.destroy()
    return distinct_lines


def _shuffle_packed_records(
    df: DataFrame, mapper: Callable[[Batches], _HashedRecords], n_partitions: int
) -> DataFrame:
    """Pack the records that ``mapper`` produces from ``df``, then shuffle and sort them by partition."""
    packed = map_batches(
        df,
        lambda batches: _pack_by_partition(mapper(batches), n_partitions),
        "part long, kind int, records binary",
    )
    return packed.repartition("part").sortWithinPartitions("part", "kind")


def _find_candidates(
    distinct_lines: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Return the bucket entries that may have a match, and their lines with position, text, features and pivot."""
    lines_to_load = (
        distinct_lines.where(F.size("buckets") > 0)
        .repartition(*ROW_KEY)
        .groupBy(ROW_KEY)
    )
    lines_to_load = lines_to_load.agg(
        F.collect_list(F.struct("id", "line", "buckets")).alias("wanted")
    )
    sources = texts.join(lines_to_load, ROW_KEY).dropDuplicates(ROW_KEY)
    schema = f"{_LINE_KEY_SCHEMA}, id long, buckets array<long>, wording binary, {_FEATURE_SCHEMA}"
    line_features = stage(map_slices(sources, _extract_line_features, schema))

    entries = line_features.select(
        F.explode("buckets").alias("bucket"), "id", *_FEATURE_COLUMNS
    )
    sorted_entries = entries.repartitionByRange("bucket", "id").sortWithinPartitions(
        "bucket", "id"
    )
    members = stage(
        map_batches(
            sorted_entries,
            partial(_pivots, likeness),
            "bucket long, id long, pivot long",
        )
    )
    pivots = members.groupBy("id").agg(F.min("pivot").alias("pivot"))
    # Most lines have no candidate, so keep their text out of every verification shuffle.
    return members.drop("pivot"), stage(
        pivots.join(line_features.drop("buckets"), "id").hint("rebalance")
    )


def _cluster_lines(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Compute the connected components of similar lines."""
    verify_pairs = partial(
        _verified, wordings=candidates.select("id", "wording"), likeness=likeness
    )
    features = candidates.select("id", *_FEATURE_COLUMNS)
    roots = connected_components(
        verify_pairs(_pairs(candidates.where("pivot is not null"), "pivot")), stage
    )
    pair_budget = _PAIRS_PER_MEMBER * members.count()
    prev_pair_count = math.inf
    for iteration in count():
        multi_cluster_entries = _find_multi_cluster_buckets(
            stage(_with_roots(members.select("bucket", "id"), roots)), iteration
        )
        members = stage(multi_cluster_entries.join(features, "id"))
        pair_count = members.where("stray").agg(F.sum("members")).first()[0] or 0
        use_representatives = pair_budget < pair_count < prev_pair_count / 2
        edges = stage(verify_pairs(_open_pairs(members, likeness, use_representatives)))
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges), stage)
        if not use_representatives:
            return roots
        prev_pair_count = pair_count


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots.toDF("id", "root"), "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )


def _find_duplicate_positions(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the positions of the distinct lines that are not the first in their cluster."""
    grouped = _with_roots(candidates, roots).groupBy("root")
    first_positions = grouped.agg(F.min(F.struct(*_LINE_KEY)).alias("first")).select(
        "first.*"
    )
    return candidates.select(_LINE_KEY).join(first_positions, _LINE_KEY, "left_anti")


def _find_multi_cluster_buckets(entries: DataFrame, seed: int) -> DataFrame:
    """Return the entries of buckets that contain multiple clusters, with the bucket size as ``members``.

    ``stray`` flags entries outside the bucket's largest cluster. ``envoy`` is a random representative of that cluster.
    """
    representative = F.min_by("id", F.xxhash64("id", "bucket", F.lit(seed))).alias(
        "envoy"
    )
    clusters = entries.groupBy("bucket", "root").agg(
        F.count("*").alias("n"), representative
    )
    largest = F.max(F.struct("n", "root", "envoy")).alias("largest")
    multi_cluster_buckets = aggregate_by_key(
        clusters, "bucket", largest, F.sum("n").alias("members")
    ).where("members > largest.n")
    outside_largest = F.col("root") != F.col("largest.root")
    return entries.join(multi_cluster_buckets, "bucket").select(
        *entries.columns, "members", outside_largest.alias("stray"), "largest.envoy"
    )


def _open_pairs(
    mixed: DataFrame, likeness: SimilarityConfig, envoys_only: bool
) -> DataFrame:
    """Return cross-cluster candidate pairs. At least one line of each is outside its bucket's largest cluster."""

    def max_word_overlap(left_prefix: str, right_prefix: str) -> Column:
        missing_bits = (
            F.col(left_prefix + name).bitwiseAND(F.bitwise_not(right_prefix + name))
            for name in _SKETCH_COLUMNS
        )
        return F.col(f"{left_prefix}size") - sum(map(F.bit_count, missing_bits))

    mixed = mixed if envoys_only else _with_larger_buckets(mixed)
    renamed = (
        F.col(name).alias(f"other_{name}")
        for name in mixed.columns
        if name not in ("bucket", "id")
    )
    left = mixed.where("stray")
    right = mixed.select("bucket", F.col("id").alias("other"), *renamed)
    max_size = F.greatest("size", "other_size")
    is_candidate = (
        max_size
        - F.least(max_word_overlap("", "other_"), max_word_overlap("other_", ""))
        <= likeness.share * max_size
    )
    if envoys_only:
        representatives = right.where("other = other_envoy")
        pairs = left.join(representatives, "bucket").where(is_candidate)
    else:
        is_cross_cluster = F.expr(
            "root != other_root and (id < other or not other_stray)"
        )
        pairs = left.join(right, "bucket").where(
            is_cross_cluster
            & is_candidate
            & ~F.arrays_overlap("larger", "other_larger")
        )
    return _pairs(pairs, "other")


def _with_larger_buckets(mixed: DataFrame) -> DataFrame:
    """Add the line's top buckets that are ``larger`` than the entry's own. Lines that share one are paired there."""
    by_size = Window.partitionBy("id").orderBy(F.desc("members"), "bucket")
    top_bucket = F.when(
        F.row_number().over(by_size) <= _LEADING_BUCKETS, F.col("bucket")
    )
    larger_buckets = F.collect_list("leading").over(
        by_size.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        mixed.withColumn("leading", top_bucket)
        .withColumn("larger", larger_buckets)
        .drop("leading")
    )


def _pairs(rows: DataFrame, other: str) -> DataFrame:
    return rows.select(
        F.least("id", other).alias("id"), F.greatest("id", other).alias("other")
    ).distinct()


def _verified(
    pairs: DataFrame, wordings: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def verify(batch: pa.RecordBatch) -> Columns:
        left_words, right_words = (
            map(bytes.split, batch[name].to_pylist())
            for name in ("wording", "other_wording")
        )
        is_similar = [
            is_within_edit_distance(a, b, likeness.share * max(len(a), len(b)))
            for a, b in zip(left_words, right_words)
        ]
        return batch.select(["id", "other"]).filter(is_similar).columns

    pairs_with_text = pairs.join(wordings, "id").join(
        wordings.toDF("other", "other_wording"), "other"
    )
    return map_slices(pairs_with_text, verify, "id long, other long", by="wording")


def _split_lines(texts: pa.Array) -> RaggedArray:
    lists = pc.split_pattern(texts, "\n")
    return RaggedArray(lists.flatten(), lists.offsets.to_numpy().astype(np.int64))


def _hash_lines(words: RaggedArray) -> np.ndarray:
    return span_hashes(words.values, words.offsets[:-1], words.offsets[1:]).view(
        np.int64
    )


def _make_records(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), kind)
    for name, column in zip(kind.names, columns, strict=True):
        records[name] = column
    return records


def _first_occurrence_indices(uses: np.ndarray) -> np.ndarray:
    """Return the index of each distinct line's first occurrence, ordered by line id."""
    order = np.lexsort([uses[name] for name in reversed(_OCCURRENCE_DTYPE.names)])
    return order[run_starts(uses["id"][order])]


def _extract_occurrences_and_keys(
    likeness: SimilarityConfig, commonness: Broadcast, batches: Batches
) -> _HashedRecords:
    """Yield each line's first occurrence per slice, and the blocking keys of lines long enough for a fuzzy match."""
    for batch in iter_slices(batches):
        lines = _split_lines(batch["text"])
        words = hash_line_words(normalize_lines(lines.values))
        nonempty_indices = np.flatnonzero(words.lengths)
        words = words.without_empty_rows()
        ids, doc_indices = _hash_lines(words), lines.owner_of(nonempty_indices)
        row_keys = (batch[name].to_numpy()[doc_indices] for name in ROW_KEY)
        occurrences = _make_records(
            _OCCURRENCE_DTYPE,
            ids,
            *row_keys,
            nonempty_indices - lines.offsets[doc_indices],
        )
        mask = np.zeros(len(words), bool)
        mask[_first_occurrence_indices(occurrences)] = True
        yield occurrences[mask], ids[mask]

        mask &= (words.lengths + 1) * likeness.share >= 1
        keys = blocking_keys(words, likeness.share, commonness.value)
        hashes = keys.values[np.repeat(mask, keys.lengths)]
        counts = keys.lengths * mask
        hashes = hashes >> GRADE_BITS << GRADE_BITS | np.repeat(
            length_buckets(words.lengths, likeness.share), counts
        )
        yield _make_records(_ENTRY_DTYPE, hashes, np.repeat(ids, counts)), hashes


def _pack_by_partition(found: _HashedRecords, n_partitions: int) -> Iterator[Columns]:
    buffers, n_buffered = defaultdict(list), 0
    for records, hashes in found:
        partition_ids = (hashes.view(np.uint64) >> 32) * n_partitions >> 32
        buffers[records.dtype].append(
            (records, partition_ids.astype(np.min_scalar_type(n_partitions)))
        )
        n_buffered += len(records)
        if n_buffered >= _ENTRIES_AT_ONCE:
            yield from map(_pack_records, buffers.values())
            buffers, n_buffered = defaultdict(list), 0
    yield from map(_pack_records, buffers.values())


def _pack_records(found: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
    record_chunks, partition_chunks = zip(*found)
    partition_ids = np.concatenate(partition_chunks)
    order = np.argsort(partition_ids, kind="stable")
    records = _concat_records(record_chunks).take(order)
    partition_ids = partition_ids[order]
    starts = run_starts(partition_ids)
    packed = RaggedArray(
        records.view(np.uint8), np.append(starts, len(partition_ids)) * records.itemsize
    )
    return (
        partition_ids[starts],
        np.full(len(starts), _RECORD_DTYPES.index(records.dtype)),
        packed.as_binary(),
    )


def _concat_records(chunks: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes to avoid numpy's field-by-field copy."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def _unpack_records(batches: Batches) -> Iterator[tuple[int, np.dtype, np.ndarray]]:
    for batch in iter_slices(batches, "records", _UNPACKED_BYTES):
        partition_ids = batch["part"].to_numpy()
        dtype_codes = batch["kind"].to_numpy()
        for start, end in pairwise(
            [*run_starts(partition_ids, dtype_codes), len(batch)]
        ):
            dtype = _RECORD_DTYPES[dtype_codes[start]]
            yield partition_ids[start], dtype, text_bytes(
                batch["records"][start:end]
            ).values.view(dtype)


def _sieve(batches: Batches, at_once: int = _ENTRIES_AT_ONCE) -> _HashedRecords:
    """Re-key sorted packed records by line id, passing occurrences through and converting keys to bucket members."""
    for (partition_id, dtype), chunks in groupby(
        _unpack_records(batches), itemgetter(0, 1)
    ):
        chunks = map(itemgetter(2), chunks)
        # Copy the occurrences so that they do not pin whole batches in memory while buffered for packing.
        for records in (
            _iter_bucket_members(partition_id, chunks, at_once)
            if dtype == _ENTRY_DTYPE
            else map(np.copy, chunks)
        ):
            yield records, records["id"]


def _iter_bucket_members(
    part: int, chunks: Iterator[np.ndarray], at_once: int
) -> Iterator[np.ndarray]:
    """Yield a partition's (bucket, id) records without singleton keys. Oversized (skewed) partitions are not filtered."""
    buffer, n_buffered = [], 0
    while n_buffered <= at_once and (chunk := next(chunks, None)) is not None:
        buffer.append(chunk)
        n_buffered += len(chunk)
    if n_buffered <= at_once:
        yield _make_records(
            _MEMBER_DTYPE, *_find_shared_buckets(_concat_records(buffer))
        )
    else:
        for chunk in chain(buffer, chunks):
            yield _make_records(
                _MEMBER_DTYPE,
                part << 32 | chunk["key"].astype(np.int64) >> GRADE_BITS,
                chunk["id"],
            )


def _aggregate_distinct_lines(batches: Batches) -> Iterator[Columns]:
    """Reduce sorted packed records to each line's first occurrence and buckets, deduplicating incrementally."""
    for _, chunks in groupby(_unpack_records(batches), itemgetter(0)):
        occurrences, members = np.empty(0, _OCCURRENCE_DTYPE), np.empty(
            0, _MEMBER_DTYPE
        )
        for _, dtype, chunk in chunks:
            if dtype == _OCCURRENCE_DTYPE:
                occurrences = _concat_records([occurrences, chunk])
                occurrences = occurrences.take(_first_occurrence_indices(occurrences))
            else:
                members = _concat_records([members, chunk])
                members = members.take(np.lexsort((members["bucket"], members["id"])))
                members = members.take(run_starts(members["bucket"], members["id"]))
        offsets = np.append(
            np.searchsorted(members["id"], occurrences["id"]), len(members)
        )
        yield *(
            occurrences[name].copy() for name in _OCCURRENCE_DTYPE.names
        ), RaggedArray(members["bucket"].copy(), offsets).as_lists()


def _find_shared_buckets(entries: np.ndarray) -> Columns:
    """Return the buckets with multiple lines. A bucket's id is the sum of its line ids, so identical buckets merge.

    A bucket is a chain of keys, each within ``GRADE_REACH`` of the next: the same n-gram in lines of similar length.
    """
    indexed_keys = np.sort(
        entries["key"].astype(np.int64) << 32 | np.arange(len(entries))
    )
    continues_chain = np.concatenate(
        ([False], np.diff(indexed_keys >> 32) <= GRADE_REACH, [False])
    )
    chained_indices = np.flatnonzero(continues_chain[:-1] | continues_chain[1:])
    chain_ids = np.cumsum(~continues_chain[chained_indices])
    ids = entries["id"][indexed_keys[chained_indices].astype(np.uint32)]
    ids = ids[np.lexsort((ids, chain_ids))]
    distinct = run_starts(chain_ids, ids)
    buckets = RaggedArray(
        ids[distinct], np.append(run_starts(chain_ids[distinct]), len(distinct))
    )
    is_shared = np.repeat(buckets.lengths > 1, buckets.lengths)
    return (
        np.repeat(buckets.sums(buckets.values, np.int64), buckets.lengths)[is_shared],
        buckets.values[is_shared],
    )


@dataclass(frozen=True)
class _LineFeatures:
    """Word counts, sketches (one row per long) and sketch bit collision counts for a batch of lines."""

    sizes: np.ndarray
    bits: np.ndarray
    hidden: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _LineFeatures:
        sizes, *sketch_columns = (batch[name].to_numpy() for name in _FEATURE_COLUMNS)
        bits = np.stack(sketch_columns).view(np.uint64)
        return cls(
            sizes, bits, sizes - np.bitwise_count(bits).sum(axis=0, dtype=np.int64)
        )

    def close(
        self, left: np.ndarray, right: np.ndarray, max_edit_ratio: float
    ) -> np.ndarray:
        """Return whether the lines at the given indices, broadcast against each other, are candidate pairs."""
        shared_bits = np.bitwise_count(
            self.bits.take(left, 1) & self.bits.take(right, 1)
        ).sum(axis=0, dtype=np.uint16)
        max_size = np.maximum(self.sizes[left], self.sizes[right])
        return (
            max_size - shared_bits - np.minimum(self.hidden[left], self.hidden[right])
            <= max_edit_ratio * max_size
        )


def _pivots(
    likeness: SimilarityConfig, batches: Batches, searched: int = _SEARCHED_MEMBERS
) -> Iterator[Columns]:
    """Yield the sorted entries that have a candidate in their bucket, with the first such candidate as their pivot.

    If a bucket may span batches or has more than ``searched`` members, only its first members are tried. Its entries
    are kept even without a pivot, and the cross-cluster join finds their candidates.
    """
    for batch, is_complete in _iter_bucket_batches(batches):
        buckets = batch["bucket"].to_numpy()
        ids = batch["id"].to_numpy()
        features = _LineFeatures.of(batch)
        bounds = np.append(run_starts(buckets), len(batch))
        starts, ends = (
            np.repeat(offsets, np.diff(bounds)) for offsets in (bounds[:-1], bounds[1:])
        )
        pivots = np.full(len(batch), -1)
        rows = np.flatnonzero(ends - starts > 1)
        other_rows = starts[rows]
        for _ in range(_MAX_PIVOT_ATTEMPTS):
            if not len(rows):
                break
            is_candidate = features.close(rows, other_rows, likeness.share) & (
                rows != other_rows
            )
            pivots[rows[is_candidate]] = other_rows[is_candidate]
            is_pending = ~is_candidate & (other_rows + 1 < ends[rows])
            rows = rows[is_pending]
            other_rows = other_rows[is_pending] + 1
        is_searchable = is_complete & (ends - starts <= searched)
        rows = rows[is_searchable[rows]]
        for unmatched in np.split(rows, run_starts(starts[rows]))[1:]:
            unchecked = np.arange(
                starts[unmatched[0]] + _MAX_PIVOT_ATTEMPTS, ends[unmatched[0]]
            )
            pivots[unmatched] = _first_candidates(
                features, unmatched, unchecked, likeness.share
            )
        keep_mask = (pivots >= 0) | ~is_searchable
        yield buckets[keep_mask], ids[keep_mask], pa.array(
            ids[pivots[keep_mask]], mask=pivots[keep_mask] < 0
        )


def _iter_bucket_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-batch sorted entries at bucket boundaries, unless a single bucket fills a batch.

    Each batch is yielded with a mask of the entries whose bucket is known to be fully contained in it.
    """
    carryover = None
    for batch in filter(len, batches):
        has_carryover = carryover is not None
        batch = pa.concat_batches([carryover, batch]) if has_carryover else batch
        buckets = batch["bucket"].to_numpy()
        is_complete = (has_carryover | (buckets != buckets[0])) & (
            buckets != buckets[-1]
        )
        split_index = run_starts(buckets)[-1] or len(batch)
        yield batch[:split_index], is_complete[:split_index]
        carryover = batch[split_index:] if split_index < len(batch) else None
    if carryover is not None:
        yield carryover, np.zeros(len(carryover), bool)


def _first_candidates(
    features: _LineFeatures,
    rows: np.ndarray,
    other_rows: np.ndarray,
    max_edit_ratio: float,
) -> np.ndarray:
    """Return each row's first candidate in ``other_rows``, or -1 if it has none.

    Rows are chunked by length, and each chunk is only compared with lines of a compatible length.
    """
    matches = np.full(len(rows), -1)
    sizes = features.sizes[other_rows]
    for chunk in np.array_split(
        np.argsort(features.sizes[rows]), -(-len(rows) // _FORMS_AT_ONCE)
    ):
        min_size, max_size = features.sizes[rows[chunk[[0, -1]]]]
        left = rows[chunk, None]
        right = other_rows[
            (min_size - sizes <= max_edit_ratio * min_size)
            & (sizes - max_size <= max_edit_ratio * sizes)
        ]
        if len(right):
            is_candidate = features.close(left, right[None], max_edit_ratio) & (
                left != right
            )
            matches[chunk] = np.where(
                is_candidate.any(axis=1), right[is_candidate.argmax(axis=1)], -1
            )
    return matches


def _extract_line_features(batch: pa.RecordBatch) -> Columns:
    lines = _split_lines(batch["text"])
    doc_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
    ids, positions, buckets = batch["wanted"].flatten().flatten()
    normalized = normalize_lines(
        lines.values.take(lines.offsets[doc_indices] + positions.to_numpy())
    )
    words = hash_line_words(normalized)
    row_keys = batch.select(ROW_KEY).take(doc_indices)
    return (
        *row_keys.columns,
        positions,
        ids,
        buckets,
        normalized.as_binary(),
        words.lengths,
        *compute_sketches(words).T.copy(),
    )


def _remove_lines(batch: pa.RecordBatch) -> Columns:
    lines = _split_lines(batch["text"])
    retained_positions = batch["staying"]
    is_retained, is_removed = np.zeros((2, len(lines.values)), bool)
    is_retained[
        lines.offsets[pc.list_parent_indices(retained_positions).to_numpy()]
        + retained_positions.flatten().to_numpy()
    ] = True
    other_lines = normalize_lines(lines.values.filter(~is_retained))
    is_removed[~is_retained] = other_lines.sums(
        other_lines.values != ord(" "), np.bool_
    )
    output_lines = RaggedArray(
        lines.values.filter(~is_removed),
        lengths_to_offsets(lines.sums(~is_removed, np.int64)),
    )
    return (
        pc.binary_join(output_lines.as_lists(), "\n"),
        lines.sums(is_retained | is_removed, np.int64),
        lines.sums(is_removed, np.int64),
    )
