"""Run a corpus operator with default parameters, reading from Parquet and writing a new Parquet table."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway.llm import byte_bpe, fixity, quality_classifier, warc
from gaitway.llm.decontamination import find_benchmark_matches
from gaitway.llm.jaccard_join import similarity_classes
from gaitway.llm.line_dedup import dedup_lines
from gaitway.llm.lm_scoring import score_texts
from gaitway.llm.quality_rules import apply_rules
from gaitway.llm.substring_dedup import remove_repeated_words
from gaitway.llm.suffix_dedup import remove_repeated_bytes
from gaitway.session import get_or_create_session


def classify(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Score quality and toxicity. Sites are derived from the url column if present, otherwise from source and lang."""
    docs = spark.read.parquet(documents)
    site_columns = (
        quality_classifier.parse_host_and_path(F.col("url"))
        if "url" in docs.columns
        else (F.col("source"), F.col("lang"))
    )
    return quality_classifier.classify(docs, spark.read.parquet(labels), *site_columns)


def rules(spark: SparkSession, documents: str) -> DataFrame:
    """Apply quality rules for length, repetition and divergence from the document's language."""
    return apply_rules(spark.read.parquet(documents))


def score(spark: SparkSession, documents: str, held_out: str) -> DataFrame:
    """Score documents with a PPM model trained on rows where the SQL predicate held_out is false."""
    return score_texts(spark.read.parquet(documents), F.expr(held_out))


def near_duplicates(spark: SparkSession, documents: str) -> DataFrame:
    """Group documents into near-duplicate clusters."""
    return similarity_classes(spark.read.parquet(documents))


def cut_lines(spark: SparkSession, documents: str) -> DataFrame:
    """Remove lines that are near-duplicates of earlier lines."""
    return dedup_lines(spark.read.parquet(documents))


def cut_words(spark: SparkSession, documents: str) -> DataFrame:
    """Remove all repeated 35-word sequences."""
    return remove_repeated_words(spark.read.parquet(documents))


def cut_bytes(spark: SparkSession, documents: str) -> DataFrame:
    """Remove all repeated 400-byte substrings."""
    return remove_repeated_bytes(spark.read.parquet(documents)).drop("kept_bytes")


def leaks(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """Detect contamination by listing the benchmark items found in documents."""
    return find_benchmark_matches(
        spark.read.parquet(documents), spark.read.parquet(benchmark)
    )


def encode(spark: SparkSession, documents: str, ranks: str) -> DataFrame:
    """Replace text with token IDs, using a BPE ranks file."""
    return byte_bpe.encode(
        spark.read.parquet(documents), byte_bpe.Vocabulary.from_file(ranks)
    ).drop("text")


def decode(spark: SparkSession, tokens: str, ranks: str) -> DataFrame:
    """Replace token IDs with decoded bytes, using a BPE ranks file."""
    return byte_bpe.decode(
        spark.read.parquet(tokens), byte_bpe.Vocabulary.from_file(ranks)
    ).drop("token_ids")


def archive(spark: SparkSession, pages: str, folder: str) -> DataFrame:
    """Write pages as WARC archives to a new folder and return a manifest of the archives."""
    return warc.write_archives(
        spark.read.parquet(pages), folder, datetime.now(timezone.utc)
    )


def audit(spark: SparkSession, trusted: str, replica: str) -> DataFrame:
    """List the records that differ between a replica folder of WARC archives and a trusted copy."""
    return fixity.audit(spark, trusted, replica)


_SCORING_COMMANDS = (classify, rules, score, near_duplicates, leaks)
_TRANSFORM_COMMANDS = (cut_lines, cut_words, cut_bytes, encode, decode)
_ARCHIVE_COMMANDS = (archive, audit)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gaitway.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (*_SCORING_COMMANDS, *_TRANSFORM_COMMANDS, *_ARCHIVE_COMMANDS):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in [*inspect.signature(job).parameters, "output"][1:]:
            subparser.add_argument(name)
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    job(get_or_create_session(f"gaitway {job.__name__}"), **arguments).write.parquet(
        output
    )


if __name__ == "__main__":
    main()
