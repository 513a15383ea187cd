"""Tests comparing base rule counts with a pure Python reference and filter decisions with independent labels."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from gaitway.llm import queries
from gaitway.llm.quality_rules import apply_rules, jensen_shannon_distance
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    random_words,
    random_sentence,
    stored_texts,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_quality_rules_query_on_sample_corpus(spark, medium_data):
    result = queries.quality_rules(spark, medium_data)
    assert_rows(
        result.select(BASE_COLUMNS),
        [
            (n, *brute_force.rule_counts(t))
            for n, t in stored_texts(medium_data).items()
        ],
    )
    labelled = result.where(~F.col("base_failed")).join(
        queries.read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_edge_case_rows_and_base_rule_thresholds(spark):
    rng = random.Random(4)
    texts = [
        "".join(
            rng.choices(["a", "b", "🏃", "#", " ", "\n", "\r", "\x0b", "\xa0"], k=n)
        )
        for n in range(150)
    ]
    texts += [
        random_sentence(1, 49),
        random_sentence(1, 50),
        "a a a a",
        "a b a b a",
        "x\n x\nx\n \n \nx\r\nx",
    ]
    texts += [
        f"{random_sentence(2, 15)} {random_sentence(3, n_filler)} {random_sentence(2, 15)}"
        for n_filler in (29, 30)
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    result = apply_rules(documents(spark, rows))
    assert_rows(
        result.select(BASE_COLUMNS),
        [(n, *brute_force.rule_counts(text)) for n, text in rows],
    )
    assert result.where("kept is null or kept and base_failed").isEmpty()


def test_text_is_compared_with_its_language_reference_when_available(spark):
    def make_text(seed: int, stopwords: list[str]) -> str:
        rng = random.Random(seed)
        return " ".join(
            rng.choice(stopwords) if i % 2 else word
            for i, word in enumerate(random_words(seed, 300))
        )

    english = ["the", "of", "and"]
    german = ["der", "und", "zu"]
    baseline = [("en", make_text(n, english)) for n in range(30)] + [
        (None, make_text(n, german)) for n in range(30, 60)
    ]
    outliers = [
        ("en", make_text(60, german)),
        ("en", make_text(61, english).replace("a", "7").replace("i", "%")),
    ]
    langs, texts = zip(*outliers, ("rare", make_text(62, german).upper()), *baseline)
    result = apply_rules(documents(spark, enumerate(texts), lang=list(langs)))
    assert_rows(result.where(~F.col("kept")).select("doc_id"), [(0,), (1,)])
    assert_rows(result.where("word_distance is null").select("doc_id"), [(2,)])


def test_jensen_shannon_distance(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .toDF(*"abc")
    )
    assert_rows(distances, [(0.0, 1.0, math.sqrt(1.5 - 0.75 * math.log2(3)))])


def test_empty_input(spark):
    assert apply_rules(documents(spark, [])).count() == 0
