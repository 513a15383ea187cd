"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenise."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway.llm.byte_bpe import Vocabulary, decode, encode
from gaitway.llm.decontamination import drop_contaminated
from gaitway.llm.frames import named, sanitized_text
from gaitway.llm.jaccard_join import drop_near_duplicates
from gaitway.llm.line_dedup import dedup_lines
from gaitway.llm.quality_classifier import filter_by_quality
from gaitway.llm.queries import read_corpus_table
from gaitway.llm.staging import materialize, workspace
from gaitway.session import get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely low quality or toxic, and those whose text is null or has no words."""
    return filter_by_quality(
        docs,
        read_corpus_table(spark, sf_dir, "labels"),
        host=F.col("source"),
        path=F.col("lang"),
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, recompute ``n_chars`` and drop documents that lose every line.

    Null text becomes an empty string. All other columns pass through, regardless of their names.
    """
    passthrough = F.struct(
        *(named(name) for name in docs.columns if name != "text")
    ).alias("others")
    deduped_df = dedup_lines(docs.select("doc_id", "text", passthrough)).where(
        "n_removed = 0 or n_removed < n_lines"
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return deduped_df.select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Documents without words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Other rows, including those with null text, are unchanged."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and ``n_tokens``, and flag whether decoding round-trips.

    Null text produces no tokens. The new columns overwrite existing columns with the same names.
    """
    vocabulary = Vocabulary.from_file()
    tokens = decode(encode(docs, vocabulary), vocabulary)
    return tokens.withColumn(
        "round_trips", F.col("decoded") == sanitized_text().cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_duplicate_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as write:
        for _, stage in cleaning_stages:
            docs = write(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "training-tokens")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the new table of tokens")
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.data_dir).write.parquet(
        args.output
    )
