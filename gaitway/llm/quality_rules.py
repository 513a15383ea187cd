"""Quality rules based on distribution divergence, using only built-in DataFrame functions.

Each document's character-class and common-word distributions are compared by Jensen-Shannon distance with
per-language reference distributions learned from the whole corpus. Texts are scanned twice and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitway.llm.frames import WHITESPACE_PATTERN, sanitized_text, split_words
from gaitway.llm.staging import materialize, workspace

# Each class is counted by stripping it from the remaining text, so frequent classes come first to shorten later scans.
_CHARACTER_CLASSES = {
    "lower": r"\p{Ll}",
    "space": WHITESPACE_PATTERN,
    "upper": r"\p{Lu}",
    "stop": r"[.,]",
    "symbol": r"[#*$%&|<>]",
    "letter": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "punctuation": r"\p{P}",
}
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document thresholds. Distances range from 0 to 1; short texts get extra tolerance for sampling noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.22
    max_word_distance: float = 0.25
    common_words: int = 24
    min_reference_words: int = 2000


def apply_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate the quality rules for each row, using ``doc_id``, ``text`` and ``lang``; other columns are ignored.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line), ``n_repeat_words`` (words in a trigram that repeats within the text), ``base_failed`` (too
    short or too repetitive), ``kept``, ``character_distance`` and ``word_distance``.

    Null text is treated as empty and fails as too short. Rows with a null language form their own group. If a
    language has too little text for a reference distribution, the distances are null and only the base rules apply.
    Null ids and duplicate rows are evaluated like any other row.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        sanitized_text(),
    )
    with workspace(docs.sparkSession, "quality-rules") as stage:
        common_words = stage(_common_words(texts, thresholds.common_words))
        profiles = stage(
            _build_document_profiles(
                texts.join(common_words, "lang", "left"), thresholds
            )
        )
        # Low-quality documents bias the references, so recompute them from the documents that pass the first round.
        initial_references = stage(
            _build_language_profiles(profiles.where(~F.col("base_failed")), thresholds)
        )
        references = stage(
            _build_language_profiles(
                _evaluate_rules(profiles, initial_references, thresholds).where("kept"),
                thresholds,
            )
        )
        results = _evaluate_rules(profiles, references, thresholds)
        columns = [
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            "kept",
            "character_distance",
            "word_distance",
        ]
        return materialize(results.select(columns), "quality-verdicts")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = _array_sum(
        F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    )
    return F.sqrt(F.abs(divergence))


def _common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent words per language, without normalization."""
    counts = (
        texts.select("lang", F.explode(split_words(F.col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = counts.withColumn("place", rank).where(F.col("place") <= top_n)
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )


def _build_document_profiles(
    texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Compute base-rule counts and the character-class and common-word distributions, each with an "other" bin."""
    text = F.col("text")
    words = F.col("words")
    n_words = F.col("n_words")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != ""
    )
    df = texts.withColumns(
        {
            "words": split_words(text),
            "lines": lines,
            "length": F.length(text),
            "rest": text,
        }
    )
    df = df.withColumn("n_words", F.array_size(words).cast("long"))
    for name, pattern in _CHARACTER_CLASSES.items():
        df = df.withColumn("stripped", F.regexp_replace("rest", pattern + "+", ""))
        df = df.withColumns(
            {name: F.length("rest") - F.length("stripped"), "rest": F.col("stripped")}
        )
    vocab_positions = F.transform(
        words, lambda word: F.array_position(F.col("common"), word)
    )
    df = df.withColumn("places", F.array_remove(vocab_positions, 0))
    word_counts = (
        F.array_size("places") - F.array_size(F.array_remove("places", n + 1))
        for n in range(thresholds.common_words)
    )
    df = _with_repeat_words(df.withColumn("uses", F.array(*word_counts)))
    too_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return df.select(
        "doc_id",
        "lang",
        "n_words",
        (F.col("length") - F.col("space")).cast("long").alias("word_chars"),
        F.col("symbol").cast("long").alias("n_symbols"),
        (F.array_size("lines") - F.array_size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < thresholds.min_words) | too_repetitive).alias("base_failed"),
        _shares(F.array(*_CHARACTER_CLASSES, F.length("rest")), F.col("length")).alias(
            "character_shares"
        ),
        _shares(
            F.concat("uses", F.array(n_words - _array_sum(F.col("uses")))), n_words
        ).alias("word_shares"),
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Count the words in repeated windows. Candidates are found by sorting hashes, then verified by exact match."""
    words = F.col("words")
    start_words = F.slice(
        words, 1, F.greatest(F.array_size(words) - (_REPEAT_WINDOW - 1), F.lit(0))
    )

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        window_hash = F.xxhash64(
            word, *(words[position + offset] for offset in range(1, _REPEAT_WINDOW))
        )
        return F.shiftleft(window_hash, _POSITION_BITS).bitwiseOR(position)

    def extract_window_and_position(packed: Column) -> Column:
        position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        window = F.concat_ws(
            " ", *(words[position + offset] for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(window.alias("window"), position.alias("at"))

    df = df.withColumn(
        "hashed", F.sort_array(F.transform(start_words, pack_hash_and_position))
    )
    candidates = _filter_duplicate_elements(
        F.col("hashed"), lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    df = df.withColumn(
        "suspects", F.sort_array(F.transform(candidates, extract_window_and_position))
    )
    repeated = _filter_duplicate_elements(
        F.col("suspects"), lambda candidate: candidate["window"]
    )
    covered_positions = F.flatten(
        F.transform(
            repeated,
            lambda repeat: F.sequence(repeat["at"], repeat["at"] + _REPEAT_WINDOW - 1),
        )
    )
    return df.withColumn(
        "n_repeat_words", F.array_size(F.array_distinct(covered_positions)).cast("long")
    )


def _filter_duplicate_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(F.get(sorted_array, index - 1))) | (
            key(item) == key(F.get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _build_language_profiles(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Average the document distributions for each language with at least ``min_reference_words`` words."""
    n_classes = len(_CHARACTER_CLASSES) + 1
    frequencies = F.posexplode(F.concat("character_shares", "word_shares")).alias(
        "bin", "share"
    )
    means = (
        profiles.select("lang", "n_words", frequencies)
        .groupBy("lang", "bin")
        .agg(F.avg("share").alias("share"), F.sum("n_words").alias("n_words"))
    )
    frequencies_by_bin = F.sort_array(F.collect_list(F.struct("bin", "share")))[
        "share"
    ].alias("shares")
    return (
        means.where(F.col("n_words") >= thresholds.min_reference_words)
        .groupBy("lang")
        .agg(frequencies_by_bin)
        .select(
            "lang",
            F.slice("shares", 1, n_classes).alias("character_reference"),
            F.slice("shares", n_classes + 1, thresholds.common_words + 1).alias(
                "word_reference"
            ),
        )
    )


def _evaluate_rules(
    profiles: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    df = profiles.join(references, "lang", "left")
    passes_rules = ~F.col("base_failed")
    checks = (
        ("character", "word_chars", thresholds.max_character_distance),
        ("word", "n_words", thresholds.max_word_distance),
    )
    for kind, sample_size_col, max_distance in checks:
        distance = jensen_shannon_distance(
            F.col(f"{kind}_shares"), F.col(f"{kind}_reference")
        )
        df = df.withColumn(f"{kind}_distance", distance)
        # A sample of n items in k bins diverges from its source distribution by about k / (8 n ln 2). Allow twice that.
        noise_tolerance = F.try_divide(
            F.array_size(f"{kind}_shares") / (4 * math.log(2)), F.col(sample_size_col)
        )
        passes_rules &= F.coalesce(
            F.col(f"{kind}_distance") <= F.sqrt(max_distance**2 + noise_tolerance),
            F.lit(True),
        )
    return df.withColumn("kept", passes_rules)


def _shares(counts: Column, total: Column) -> Column:
    return F.when(total > 0, F.transform(counts, lambda count: count / total))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
