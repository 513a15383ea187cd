"""Count units (words, byte strings) across a corpus, and sum each text's unit scores from a lookup table.

The table grows with the corpus, so it stays distributed and only a bounded number of its most frequent entries are
broadcast. This removes all hot keys and most of the data from the shuffle. The remaining units are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.arrays import RaggedArray, lengths_to_offsets
from gaitway.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    Columns,
    map_batches,
    iter_slices,
)
from gaitway.llm.staging import Stage

# Extracts each text's units as a ragged array whose values are an Arrow array.
UnitExtractor = Callable[[pa.Array], RaggedArray]

_SLICE_SIZE = 1 << 21
_COMBINED_ENTRIES = 1 << 20
_LONGEST_BROADCAST, _BANDS_PER_DOUBLING = 64, 8


def count_units(
    texts: DataFrame, extract_units: UnitExtractor, unit_type: str
) -> DataFrame:
    """Count occurrences of each ``unit`` in all texts (``uses``) and in texts flagged as ``training`` (``count``)."""

    def merge_counts(partials: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(partials).group_by("unit", use_threads=False)
        sums = groups.aggregate([("uses", "sum"), ("count", "sum")])
        return sums.select(["unit", "uses_sum", "count_sum"]).rename_columns(
            partials[0].column_names
        )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        partials = []
        for batch in iter_slices(batches, size=_SLICE_SIZE):
            for weight, mask in enumerate(
                (pc.invert(batch["training"]), batch["training"])
            ):
                units, frequencies = pc.value_counts(
                    extract_units(batch["text"].filter(mask)).values
                ).flatten()
                partials.append(
                    pa.table(
                        {
                            "unit": units,
                            "uses": frequencies,
                            "count": pc.multiply(frequencies, weight),
                        }
                    )
                )
            if sum(map(len, partials)) > _COMBINED_ENTRIES:
                partials = [merge_counts(partials)]
                if len(partials[0]) > _COMBINED_ENTRIES // 2:
                    yield from (chunk.columns for chunk in partials.pop().to_batches())
        if partials:
            yield from (chunk.columns for chunk in merge_counts(partials).to_batches())

    counts = map_batches(
        texts.select("text", "training"),
        count_partition,
        f"unit {unit_type}, uses long, count long",
    )
    return counts.groupBy("unit").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_scores(
    texts: DataFrame,
    extract_units: UnitExtractor,
    unit_table: DataFrame,
    broadcast_limit: int,
    stage: Stage,
) -> DataFrame:
    """Return ``n_units``, ``n_known`` and the total ``score`` for each row key.

    ``unit_table`` holds the ``uses``, training ``count`` and ``score`` of every ``unit`` in the texts. At most
    ``broadcast_limit`` entries are broadcast, excluding units longer than 64 bytes.
    """
    hot_units = _most_frequent_units(unit_table, broadcast_limit).select(
        "unit", F.col("count") > 0, "score"
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in hot_units.toArrow().columns]
    )

    def score_partition(batches: Batches) -> Iterator[Columns]:
        lookup_units, is_known, scores = broadcast_lookup.value
        is_known = np.append(is_known.to_numpy(False), False)
        scores = np.append(scores.to_numpy(), 0.0)
        for batch in iter_slices(batches, size=_SLICE_SIZE):
            units = extract_units(batch["text"])
            indices = (
                pc.index_in(units.values, lookup_units)
                .fill_null(len(lookup_units))
                .to_numpy()
            )
            is_missing = indices == len(lookup_units)
            unmatched = RaggedArray(
                units.values.filter(is_missing),
                lengths_to_offsets(units.sums(is_missing, np.int64)),
            )
            totals = (
                units.lengths,
                units.sums(is_known.take(indices), np.int64),
                units.sums(scores.take(indices)),
            )
            yield *batch.select(ROW_KEY).columns, *totals, unmatched.as_lists()

    schema = f"{ROW_KEY_SCHEMA}, n_units long, n_known long, score double, rest array<{dict(unit_table.dtypes)['unit']}>"
    partial_sums = stage(
        map_batches(texts.select(*ROW_KEY, "text"), score_partition, schema)
    )
    broadcast_lookup.destroy()
    joined_scores = partial_sums.select(*ROW_KEY, F.explode("rest").alias("unit")).join(
        unit_table, "unit"
    )
    joined_scores = joined_scores.select(
        *ROW_KEY, (F.col("count") > 0).cast("long").alias("n_known"), "score"
    )
    # Rows with the same key have the same text and contribute equally, so divide the sums by the row count.
    rows_per_key = F.count("n_units")
    return (
        partial_sums.drop("rest")
        .unionByName(joined_scores, allowMissingColumns=True)
        .groupBy(ROW_KEY)
        .agg(
            F.max("n_units").alias("n_units"),
            (F.sum("n_known") / rows_per_key).cast("long").alias("n_known"),
            (F.sum("score") / rows_per_key).alias("score"),
        )
    )


def _most_frequent_units(unit_table: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short units. A histogram cutoff avoids ranking them in one task."""
    short_units = unit_table.where(
        F.octet_length(F.col("unit").cast("string")) <= _LONGEST_BROADCAST
    )
    band = F.floor(F.log2("uses") * _BANDS_PER_DOUBLING)
    histogram = sorted(short_units.groupBy(band).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    return short_units.where(
        band
        > next(
            (
                level
                for (level, _), total in zip(histogram, running_totals)
                if total > limit
            ),
            -1,
        )
    )
