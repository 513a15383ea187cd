"""Quality and toxicity scoring with hierarchical empirical Bayes, combining document scores with site-level priors.

For each defect, a classifier assigns every document a likelihood ratio. The predicted probabilities are summed by
path and host over the whole corpus. Host rates are shrunk toward the corpus rate, and path rates toward their host
rate, using beta priors whose strengths are estimated from the between-group variance. The leave-one-out path rate
is the document's prior, which is then updated with its likelihood ratio.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitway.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    map_slices,
    row_key,
    filter_by_row_keys,
    sanitized_text,
)
from gaitway.llm.staging import Stage, materialize, workspace
from gaitway.llm.text_classifier import DefectModel, Features, describe, fit

# Maps each defect to the SQL predicate on the labels that identifies a positive example.
_DEFECT_CONDITIONS = {"junk": "quality = 0", "toxic": "toxic = 1"}
# Prior strength bounds, in documents. The lower bound stops a site with few documents from overriding the corpus rate.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 5.0, 1e6


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the host and first path segment of a URL, or nulls if it cannot be parsed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/?([^/]*)", 1)


def classify(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return quality and toxicity probabilities for each row of ``docs``.

    ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``. The classifiers are fitted on at most
    ``max_examples`` labelled documents, sampled by a hash of the id; site statistics cover all documents. Returns
    ``doc_id``, ``kept`` (predicted good quality and non-toxic), ``quality``, ``toxicity``, and the shrinkage
    estimates ``host_quality``, ``path_quality``, ``host_toxicity`` and ``path_toxicity``.

    A text that is null or has no words is never kept. A null host or path is treated as an empty string. Null
    labels are excluded from training, and conflicting labels resolve to the defect. With no labels, every text with
    words is kept. Null ids and duplicate rows are scored like any other row. Other columns are ignored.
    """
    return _predict_quality(docs, labels, host, path, max_examples).drop(*ROW_KEY)


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return the input rows that ``classify`` marks as ``kept``, unchanged."""
    return filter_by_row_keys(
        docs,
        _predict_quality(docs, labels, host, path, max_examples).where(~F.col("kept")),
        "left_anti",
    )


def with_site_defect_rates(
    scores: DataFrame, defects: list[str], stage: Stage
) -> DataFrame:
    """Add ``host_<defect>`` and ``path_<defect>`` to rows with ``host``, ``path`` and a probability per defect.

    The new columns are the leave-one-out posterior mean defect rates of the row's host and path.
    """

    def sum_by(df: DataFrame, *group_cols: str) -> DataFrame:
        return stage(
            df.groupBy(*group_cols).agg(
                *(F.sum(name).alias(name) for name in ["n", *defects])
            )
        )

    def prefix_totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ["n", *defects]}
        )

    path_totals = sum_by(scores.withColumn("n", F.lit(1)), "host", "path")
    host_totals = sum_by(path_totals, "host")
    corpus_totals = host_totals.agg(
        *(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ["n", *defects])
    ).first()
    hosts_with_parent = host_totals.withColumns(
        {
            f"parent_{name}": F.lit(total)
            for name, total in corpus_totals.asDict().items()
        }
    )
    host_strength = _estimate_prior_strengths(hosts_with_parent, defects)
    path_strength = _estimate_prior_strengths(
        path_totals.join(prefix_totals(host_totals, "parent"), "host"), defects
    )
    site_totals = stage(
        prefix_totals(path_totals, "path").join(
            prefix_totals(host_totals, "host"), "host"
        )
    )

    rates = {}
    for defect in defects:
        rate = F.lit((corpus_totals[defect] + 0.1) / (corpus_totals["n"] + 1))
        for level, strength in (
            ("host", host_strength[defect]),
            ("path", path_strength[defect]),
        ):
            leave_one_out_sum = F.col(f"{level}_{defect}") - F.col(defect)
            rate = rates[f"{level}_{defect}"] = (
                leave_one_out_sum + strength * rate
            ) / (F.col(f"{level}_n") - 1 + strength)
    return (
        scores.join(site_totals, ["host", "path"])
        .withColumns(rates)
        .drop("host_n", "path_n")
    )


def _estimate_prior_strengths(
    groups: DataFrame, defects: list[str]
) -> dict[str, float]:
    """Estimate beta-binomial prior strengths by the method of moments. More overdispersion gives a weaker prior."""
    n = F.col("n")
    parent_fraction = F.col("n") / F.col("parent_n")
    correlations = []
    for defect in defects:
        parent_rate = F.try_divide(f"parent_{defect}", "parent_n")
        sampling_variance = parent_rate * (1 - parent_rate) * (1 - parent_fraction)
        excess_variance = n * (F.col(defect) / n - parent_rate) ** 2 - sampling_variance
        correlations.append(
            F.try_divide(
                F.sum(excess_variance), F.sum(sampling_variance * (n - 1))
            ).alias(defect)
        )
    return {
        defect: max(
            1 / max(correlation or 0.0, 1 / _STRONGEST_PRIOR) - 1, _WEAKEST_PRIOR
        )
        for defect, correlation in groups.agg(*correlations).first().asDict().items()
    }


def _predict_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, max_examples: int
) -> DataFrame:
    site_cols = [
        F.coalesce(column.cast("string"), F.lit("")).alias(name)
        for name, column in (("host", host), ("path", path))
    ]
    texts = docs.select(
        *row_key(), F.col("doc_id").cast("long"), *site_cols, sanitized_text()
    )
    with workspace(docs.sparkSession, "quality-classifier") as stage:
        models = _fit_models(texts, labels, max_examples, stage)
        scores = stage(_score_defects(texts, models))
        scores = scores.withColumns(
            {defect: _sigmoid(F.col(f"{defect}_odds")) for defect in models}
        )
        posterior = {}
        for defect, model in models.items():
            log_likelihood_ratio = F.col(f"{defect}_odds") - math.log(
                model.cues.base_rate / (1 - model.cues.base_rate)
            )
            posterior[defect] = _sigmoid(
                _logit(F.col(f"path_{defect}")) + log_likelihood_ratio
            )
        predictions = with_site_defect_rates(scores, list(models), stage).select(
            *ROW_KEY,
            "doc_id",
            (
                F.col("has_words")
                & (posterior["junk"] <= 0.5)
                & (posterior["toxic"] <= 0.5)
            ).alias("kept"),
            (1 - posterior["junk"]).alias("quality"),
            posterior["toxic"].alias("toxicity"),
            *(
                (1 - F.col(f"{level}_junk")).alias(f"{level}_quality")
                for level in ("host", "path")
            ),
            *(
                F.col(f"{level}_toxic").alias(f"{level}_toxicity")
                for level in ("host", "path")
            ),
        )
        return materialize(predictions, "quality-scores")


def _fit_models(
    texts: DataFrame, labels: DataFrame, max_examples: int, stage: Stage
) -> dict[str, DefectModel]:
    defect_flags = F.array(
        *(
            F.max(F.expr(condition).cast("int"))
            for condition in _DEFECT_CONDITIONS.values()
        )
    ).alias("labels")
    doc_labels = stage(
        labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(defect_flags)
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(doc_labels.count() + 1))
    sample = (
        doc_labels.where(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    features = describe(
        texts.join(F.broadcast(sample), "doc_id").select("text", "labels")
    )
    # Keep one example per near-duplicate group; otherwise the rare words they share would look predictive.
    deduplicated = features.groupBy("family").agg(
        F.min(F.struct("shape", "words", "labels")).alias("example")
    )
    examples = stage(deduplicated.select("family", "example.*"))
    # A non-unique id can join to any number of texts, so apply the limit to the examples too.
    examples = examples.join(
        F.broadcast(examples.select("family").orderBy("family").limit(max_examples)),
        "family",
    )
    return {
        defect: fit(
            examples.select(
                "shape", "words", F.col("labels")[index].alias("label")
            ).dropna(subset="label")
        )
        for index, defect in enumerate(_DEFECT_CONDITIONS)
    }


def _score_defects(texts: DataFrame, models: dict[str, DefectModel]) -> DataFrame:
    def score_slice(batch: pa.RecordBatch) -> Columns:
        features = Features.of(batch["text"])
        log_odds = [model.log_odds(features) for model in models.values()]
        return (
            *batch.drop_columns("text").columns,
            features.vocabulary.lengths > 0,
            *log_odds,
        )

    schema = (
        f"{ROW_KEY_SCHEMA}, doc_id long, host string, path string, has_words boolean"
    )
    return map_slices(
        texts,
        score_slice,
        schema + "".join(f", {defect}_odds double" for defect in models),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(clipped / (1 - clipped))
