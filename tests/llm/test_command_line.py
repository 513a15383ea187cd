"""End-to-end tests that chain the corpus CLI commands as a user would."""

from __future__ import annotations

import os

import pytest

from gaitway.llm.__main__ import main
from gaitway.session import RECOMMENDED_SETTINGS, settings
from tests.comparison import assert_rows
from tests.llm.corpus import stored_texts


@pytest.fixture
def run(spark):
    with settings(spark, RECOMMENDED_SETTINGS):
        yield lambda command: main(command.split())


def test_encode_decode_round_trip(spark, run, small_data, tmp_path):
    ranks_path = os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )
    run(f"encode {small_data}/documents.parquet {ranks_path} {tmp_path}/tokens")
    run(f"decode {tmp_path}/tokens {ranks_path} {tmp_path}/texts")
    decoded_df = spark.read.parquet(f"{tmp_path}/texts").select("doc_id", "decoded")
    assert_rows(
        decoded_df,
        [(doc_id, text.encode()) for doc_id, text in stored_texts(small_data).items()],
    )


def test_audit_reports_all_pages_missing_for_empty_replica(
    spark, run, small_data, tmp_path
):
    (tmp_path / "replica").mkdir()
    run(f"archive {small_data}/pages.parquet {tmp_path}/archives {tmp_path}/list")
    run(f"audit {tmp_path}/archives {tmp_path}/replica {tmp_path}/faults")
    urls = spark.read.parquet(f"{small_data}/pages.parquet").select("url").collect()
    faults_df = spark.read.parquet(f"{tmp_path}/faults").select("target_uri", "fault")
    assert_rows(faults_df, [(url, "missing") for (url,) in urls])
