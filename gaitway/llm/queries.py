"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway.llm.byte_bpe import Vocabulary, decode, encode
from gaitway.llm.decontamination import flag_contaminated
from gaitway.llm.frames import split_words
from gaitway.llm.jaccard_join import similarity_classes
from gaitway.llm.line_dedup import dedup_lines
from gaitway.llm.lm_scoring import score_texts
from gaitway.llm.quality_classifier import classify
from gaitway.llm.quality_rules import apply_rules
from gaitway.llm.substring_dedup import remove_repeated_words
from gaitway.llm.suffix_dedup import remove_repeated_bytes
from gaitway.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and toxicity, using ``source`` as the host and ``lang`` as the path."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return classify(
        read_corpus_table(spark, data_dir),
        labels,
        host=F.col("source"),
        path=F.col("lang"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of similarity links."""
    return similarity_classes(read_corpus_table(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and return each document's text and removed line count."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word windows and a digest of the remaining words."""
    cleaned = remove_repeated_words(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.array_join(split_words(F.col("text")), " ")
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file()
    encoded = encode(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        vocabulary,
        packed=True,
    )
    return decode(encoded.drop("text"), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with PPM and unigram models trained on a 90% split of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_corpus_table(spark, data_dir), held_out)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference distributions, and ``kept`` flag."""
    return apply_rules(read_corpus_table(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the best match for each."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in repeated 400-byte windows and a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
