"""Tests for classifier accuracy and for the shrinkage and weighting of site defect rates. All URLs are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaitway.llm.quality_classifier import (
    classify,
    filter_by_quality,
    parse_host_and_path,
    with_site_defect_rates,
)
from gaitway.llm.queries import read_corpus_table
from gaitway.llm.staging import workspace
from gaitway.sources.tables import empty_table, literal_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_rows,
    documents,
    random_sentence,
)

LABELS = "doc_id long, quality int, toxic int"


def site_columns() -> tuple:
    return F.col("source"), F.col("lang")


def junk_rates(spark, sites: dict[tuple[str, str], list[float]]) -> dict:
    rows = [
        {"host": host, "path": path, "junk": junk}
        for (host, path), values in sites.items()
        for junk in values
    ]
    with workspace(spark, "sites") as stage:
        rates = with_site_defect_rates(
            spark.createDataFrame(pa.Table.from_pylist(rows)), ["junk"], stage
        ).collect()
    return {(row.host, row.path): (row.host_junk, row.path_junk) for row in rates}


def test_accuracy_on_held_out_labels(spark, medium_data):
    labels = read_corpus_table(spark, medium_data, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    scores = classify(
        read_corpus_table(spark, medium_data),
        labels.where(~is_held_out),
        *site_columns(),
    )
    eval_rows = scores.join(
        labels.where(is_held_out).toDF("doc_id", "good", "toxic"), "doc_id"
    ).collect()
    assert sum((row.quality > 0.5) == row.good for row in eval_rows) > 0.97 * len(
        eval_rows
    )
    assert sum((row.toxicity > 0.5) == row.toxic for row in eval_rows) > 0.92 * len(
        eval_rows
    )
    assert sum(row.toxic and not row.kept for row in eval_rows) > 0.6 * sum(
        row.toxic for row in eval_rows
    )
    assert scores.count() == read_corpus_table(spark, medium_data).count()


def test_sparse_hosts_shrink_toward_the_corpus_and_sparse_paths_toward_their_host(
    spark,
):
    sites = {
        (f"host {n}", "main"): [1.0] * (10 * n) + [0.0] * (200 - 10 * n)
        for n in range(1, 10)
    }
    rates = junk_rates(
        spark, sites | {("sparse", "main"): [1.0] * 2, ("host 9", "new"): [0.0]}
    )
    assert rates["host 9", "main"][0] == pytest.approx(0.45, abs=0.02)
    assert rates["host 1", "main"][1] == pytest.approx(0.05, abs=0.02)
    assert 0.25 < rates["sparse", "main"][0] < 0.35
    assert rates["host 9", "new"][1] == pytest.approx(rates["host 9", "new"][0])


def test_hosts_that_differ_only_by_chance_are_pooled(spark):
    rng = random.Random(1)
    rates = junk_rates(
        spark,
        {
            (str(n), ""): [float(rng.random() < 0.3) for _ in range(30)]
            for n in range(80)
        },
    )
    assert all(abs(host_rate - 0.3) < 0.06 for host_rate, _ in rates.values())


def test_site_defect_rate_determines_outcome_for_borderline_text(spark):
    texts = [random_sentence(n, 80) for n in range(100)] + [
        random_sentence(n, 80).replace(" ", "### ") for n in range(100, 200)
    ]
    borderline = [random_sentence(n, 80).replace(" ", " | ") for n in range(200, 402)]
    labels = [(n, int(n < 100), 0) for n in range(200)] + [
        (n, n % 2, 0) for n in range(200, 400)
    ]
    sources = ["tidy"] * 100 + ["spam"] * 100 + ["mixed"] * 200 + ["tidy", "spam"]
    docs = documents(
        spark, enumerate(texts + borderline[:-1] + borderline[-2:-1]), source=sources
    )
    scores = classify(
        docs, spark.createDataFrame(labels, LABELS), *site_columns(), max_examples=350
    )
    assert_rows(
        scores.where("doc_id >= 400").select("doc_id", "kept"),
        [(400, True), (401, False)],
    )


def test_edge_case_rows_and_labels(spark):
    rows = edge_case_rows()
    labels = literal_table(
        spark,
        [(4, 1, None), (7, None, 0), (7, 1, 0), (None, 0, 1), (99, 0, 1), (1, 1, 0)],
        LABELS,
    )
    filtered = filter_by_quality(documents(spark, rows), labels, *site_columns())
    assert_rows(
        filtered.select("doc_id", "text"),
        [(doc_id, text) for doc_id, text in rows if (text or "").strip()],
    )
    assert_extra_columns_preserved(filtered)


def test_empty_labels_or_documents(spark):
    unlabelled = classify(
        documents(spark, [(1, "some words"), (2, None)]),
        empty_table(spark, LABELS),
        *site_columns(),
    )
    assert_rows(unlabelled.select("doc_id", "kept"), [(1, True), (2, False)])
    assert (
        classify(
            documents(spark, []),
            literal_table(spark, [(1, 1, 0)], LABELS),
            *site_columns(),
        ).count()
        == 0
    )


def test_parses_host_and_first_path_segment_from_url(spark):
    urls = [
        ("https://News.Example.org/fr/1?x",),
        ("http://example.org",),
        ("::",),
        (None,),
    ]
    parsed = literal_table(spark, urls, "url string").select(
        *parse_host_and_path(F.col("url"))
    )
    assert_rows(
        parsed,
        [("news.example.org", "fr"), ("example.org", ""), (None, None), (None, None)],
    )
