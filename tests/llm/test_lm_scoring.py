"""Test PPM and unigram scores against symbol-by-symbol reference models."""

from __future__ import annotations

import math
import zlib

import pytest
from pyspark.sql import functions as F

from gaitway.llm import queries
from gaitway.llm.lm_scoring import score_texts
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import edge_case_rows, documents, random_sentence, stored_texts


def expected_rows(rows, is_held_out, order: int) -> list[tuple]:
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    unigram_model = brute_force.UnigramModel(train_texts)
    ppm_model = brute_force.PpmModel(train_texts, order)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            *unigram_model.describe(text),
            ppm_model.score(text),
        )
        for doc_id, text in rows
    ]


def test_reference_ppm_probabilities_sum_to_one_in_seen_and_unseen_contexts():
    model = brute_force.PpmModel(["abracadabra", "cab"], 2)
    for context in ((None, None), tuple(b"ra"), tuple(b"xa"), tuple(b"xx")):
        assert sum(
            model.probability(context, symbol) for symbol in [None, *range(256)]
        ) == pytest.approx(1)


def test_ppm_escape_and_exclusion_match_hand_computed_score(spark):
    scores_df = score_texts(
        documents(spark, [(0, "aab"), (1, "B")]), F.col("doc_id") == 1, order=1
    )
    # Only "a" follows the start in training, so P(escape) = 1/2. With "a" excluded, "b" and end-of-text each occur
    # once, so P("b") = 1/4. Only end-of-text follows "b", so P(end-of-text) = 1/2.
    assert_rows(
        scores_df.where("held_out").select("score", "bits_per_byte"),
        [(math.log10(1 / 16), 2.0)],
    )


@pytest.mark.parametrize(("order", "head_size"), [(0, 1 << 18), (2, 10), (6, 1000)])
def test_handles_edge_case_rows_for_any_model_order_and_broadcast_size(
    spark, order, head_size
):
    rows = [
        *edge_case_rows(long_words=3000),
        (9, "ÉÀ Upper CASE " + "x" * 200),
        (10, "x" * 200 + " " + random_sentence(1, 50)),
    ]
    scores_df = score_texts(
        documents(spark, rows), F.col("doc_id") % 3 == 0, order, head_size
    )
    assert_rows(
        scores_df.drop("bits_per_byte"),
        expected_rows(rows, lambda doc_id: doc_id is None or doc_id % 3 == 0, order),
    )


def test_query_matches_reference_on_sample_corpus(spark, small_data):
    rows = list(stored_texts(small_data).items())
    scores_df = queries.lm_scoring(spark, small_data)
    assert_rows(
        scores_df.drop("bits_per_byte"),
        expected_rows(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0, 4
        ),
    )
    assert scores_df.where("held_out").agg(F.median("bits_per_byte")).first()[0] < 3


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = score_texts(documents(spark, [(0, "a " * 500_000)]), F.lit(True))
    assert_rows(
        scores_df,
        [(0, True, 500_001, 0, 0, 0.0, -1_000_001 * math.log10(257), math.log2(257))],
    )
    assert score_texts(documents(spark, []), F.lit(False)).count() == 0
