"""Prediction by partial matching (PPM method C, with exclusion) over a byte-context trie stored as a Spark table.

A symbol is a byte value plus one; zero is both the start padding and the end-of-text marker. An n-gram packs a
context and its next symbol into one integer, using nine bits per symbol with the most recent in the lowest bits.
Masking an n-gram truncates its context, and shifting it right extracts the context.

For a context seen ``n`` times with ``d`` distinct next symbols, a symbol seen ``c`` times has probability
``c / (n + d)``, and the escape to the next shorter context has probability ``d / (n + d)``. After an escape, the
symbols of the longer context are excluded from ``n`` and ``d``. Escaping from the empty context falls back to a
uniform distribution over the remaining symbols.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.llm.arrays import RaggedArray, text_bytes
from gaitway.llm.staging import Stage

SYMBOLS, MAX_ORDER = 257, 6
_SYMBOL_BITS = 9


def byte_ngrams(order: int, texts: pa.Array) -> RaggedArray:
    """Return a packed n-gram for each byte and end-of-text marker, with ``order`` preceding symbols as context."""
    data = text_bytes(texts)
    symbols = np.insert(data.values + np.uint16(1), data.offsets[1:], 0)
    offsets = data.offsets + np.arange(len(data.offsets))
    packed = np.zeros(len(symbols), np.int64)
    for lag in reversed(range(order + 1)):
        packed <<= _SYMBOL_BITS
        packed[lag:] |= symbols[: max(len(symbols) - lag, 0)]
    for position in range(order):
        packed[offsets[:-1][data.lengths >= position] + position] &= (
            1 << _SYMBOL_BITS * (position + 1)
        ) - 1
    return RaggedArray(pa.array(packed), offsets)


def score_ngrams(counts: DataFrame, order: int, stage: Stage) -> DataFrame:
    """Add the log10 probability as ``score`` to a table of n-grams (``unit``) and their training ``count``."""
    trie = (
        _with_all_orders(counts.where("count > 0"), order)
        .groupBy("order", "gram")
        .agg(F.sum("count").alias("seen"))
    )
    trie = stage(trie)
    contexts = stage(_context_stats(trie))

    max_order_contexts = contexts.where(F.col("order") == order)
    seen = counts.where("count > 0").join(
        max_order_contexts, F.shiftright("unit", _SYMBOL_BITS) == F.col("context")
    )
    seen = seen.select(
        *counts.columns,
        F.log10(F.col("count") / (F.col("n") + F.col("d"))).alias("score"),
    )

    backoffs = _with_all_orders(counts.where("count = 0"), order).withColumn(
        "context", F.shiftright("gram", _SYMBOL_BITS)
    )
    backoffs = backoffs.join(contexts, ["order", "context"], "left").join(
        trie, ["order", "gram"], "left"
    )
    backoff_step = F.when(
        F.col("n") > 0, F.struct("order", "n", "d", "excluded", "seen")
    )
    chains = backoffs.groupBy(counts.columns).agg(
        F.sort_array(F.collect_list(backoff_step), asc=False).alias("chain")
    )
    return seen.union(
        chains.select(
            *counts.columns, _backoff_log_probability(F.col("chain")).alias("score")
        )
    )


def _with_all_orders(counts: DataFrame, order: int) -> DataFrame:
    exploded = counts.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(order))))
    return exploded.withColumn("gram", _truncate_ngram(F.col("unit"), F.col("order")))


def _truncate_ngram(ngram: Column, order: Column) -> Column:
    return ngram.bitwiseAND(
        F.bitwise_not(
            F.call_function(
                "shiftleft", F.lit(-1).cast("long"), (order + 1) * _SYMBOL_BITS
            )
        )
    )


def _context_stats(trie: DataFrame) -> DataFrame:
    """Compute each context's ``n``, ``d`` and ``excluded`` (its symbols' total count in the next shorter context)."""
    lower_order = trie.select(F.col("order") + 1, "gram", "seen").toDF(
        "order", "suffix", "there"
    )
    return (
        trie.withColumn("suffix", _truncate_ngram(F.col("gram"), F.col("order") - 1))
        .join(lower_order, ["order", "suffix"], "left")
        .groupBy("order", F.shiftright("gram", _SYMBOL_BITS).alias("context"))
        .agg(
            F.sum("seen").alias("n"),
            F.count("*").alias("d"),
            F.coalesce(F.sum("there"), F.lit(0)).alias("excluded"),
        )
    )


def _backoff_log_probability(chain: Column) -> Column:
    """Compute a symbol's log10 probability by backing off through its observed contexts, longest first.

    Every symbol of a context also occurs in the shorter contexts, so exclusion only needs the last escaped context.
    """

    def build_state(score: Column, n: Column, d: Column, coded: Column) -> Column:
        return F.struct(score, n, d, coded).cast(
            "struct<score: double, n: long, d: long, coded: boolean>"
        )

    def update_state(acc: Column, context: Column) -> Column:
        n = context["n"] - acc["n"]
        d = context["d"] - acc["d"]
        log_prob = F.when(
            d > 0, F.log10(F.coalesce(context["seen"], d) / (n + d))
        ).otherwise(0.0)
        next_state = build_state(
            acc["score"] + log_prob,
            context["excluded"],
            context["d"],
            context["seen"].isNotNull(),
        )
        return F.when(acc["coded"], acc).otherwise(next_state)

    def finalize_score(acc: Column) -> Column:
        return acc["score"] - F.when(acc["coded"], 0.0).otherwise(
            F.log10(SYMBOLS - acc["d"])
        )

    return F.aggregate(
        chain,
        build_state(F.lit(0.0), F.lit(0), F.lit(0), F.lit(False)),
        update_state,
        finalize_score,
    )
