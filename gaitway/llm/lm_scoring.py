"""Score documents with a PPM model pretrained on the corpus and with a word-unigram baseline."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.llm.arrays import RaggedArray, lengths_to_offsets, text_bytes, word_spans
from gaitway.llm.frames import ROW_KEY, row_key, sanitized_text
from gaitway.llm.ppm import MAX_ORDER, score_ngrams, byte_ngrams
from gaitway.llm.staging import Stage, materialize, workspace
from gaitway.llm.unit_tables import count_units, sum_scores

_SMOOTHING = 0.1


def score_texts(
    docs: DataFrame, held_out: Column, order: int = 4, head_size: int = 1 << 18
) -> DataFrame:
    """Score each row of ``docs`` with models trained on all rows where ``held_out`` is false.

    Both models lower-case ASCII letters. ``score`` is the log10 probability of a text's bytes and end-of-text symbol
    under PPM with contexts of up to ``order`` bytes, and ``bits_per_byte`` is the corresponding code length per symbol.
    ``base_score`` is the log10 probability of its ``n_tokens`` tokens (words plus end-of-text) under a unigram model
    with add-0.1 smoothing; ``n_known`` of them occur among the ``train_tokens``. ``head_size`` limits the number of
    broadcast entries and only affects performance.

    A null text is treated as empty, so only its end-of-text symbol is scored. Rows where ``held_out`` is null are held
    out. With no training rows, all symbols are equally likely. Duplicate rows are trained on and scored once per
    occurrence, null ids pass through, and other columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    texts = docs.select(
        "doc_id",
        *row_key(),
        F.coalesce(~held_out, F.lit(False)).alias("training"),
        sanitized_text(),
    )
    with workspace(docs.sparkSession, "lm-scoring") as stage:
        extract_ngrams = partial(_lowercase_ngrams, order)
        model = stage(
            score_ngrams(
                stage(count_units(texts, extract_ngrams, "long")), order, stage
            )
        )
        scores = stage(
            sum_scores(texts, extract_ngrams, model, head_size, stage).drop("n_known")
        )
        baseline = stage(_unigram_scores(texts, head_size, stage))
        result = (
            texts.drop("text")
            .join(scores, ROW_KEY)
            .join(baseline, ROW_KEY)
            .select(
                "doc_id",
                (~F.col("training")).alias("held_out"),
                "n_tokens",
                "n_known",
                "train_tokens",
                "base_score",
                "score",
                (-F.col("score") * math.log2(10) / F.col("n_units")).alias(
                    "bits_per_byte"
                ),
            )
        )
        return materialize(result, "lm-scores")


def _unigram_scores(texts: DataFrame, head_size: int, stage: Stage) -> DataFrame:
    counts = stage(count_units(texts, _tokenize, "binary"))
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()
    model = counts.withColumn(
        "score",
        F.log10(
            (F.col("count") + _SMOOTHING)
            / (total_tokens + _SMOOTHING * (vocab_size + 1))
        ),
    )
    scores = sum_scores(texts, _tokenize, model, head_size, stage).withColumn(
        "train_tokens", F.lit(total_tokens).cast("long")
    )
    return scores.withColumnsRenamed({"n_units": "n_tokens", "score": "base_score"})


def _lowercase_ngrams(order: int, texts: pa.Array) -> RaggedArray:
    return byte_ngrams(order, pc.ascii_lower(texts))


def _tokenize(texts: pa.Array) -> RaggedArray:
    """Split each text into lower-cased words, followed by an empty end-of-text token."""
    data = text_bytes(pc.ascii_lower(texts))
    starts, ends = word_spans(data)
    lengths = np.insert(ends - starts.values, starts.offsets[1:], 0)
    word_bytes = np.frombuffer(
        data.values.tobytes().translate(None, b" \t\n\v\f\r"), np.uint8
    )
    words = (
        RaggedArray(word_bytes, lengths_to_offsets(lengths))
        .as_binary()
        .cast(pa.binary())
    )
    return RaggedArray(words, starts.offsets + np.arange(len(starts.offsets)))
