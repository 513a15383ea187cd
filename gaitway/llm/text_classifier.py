"""Binary classifier for one document defect: logistic regression on text statistics and the strongest cue words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    normalize_bytes,
    shingle_hashes,
    text_bytes,
    word_hashes,
)
from gaitway.llm.frames import Columns, map_slices

# Character groups whose relative frequencies are used as shape features.
_CHARACTER_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "|",
    "#*$%&<>=@^~_\\{}[]",
)
_BYTE_TO_GROUP = bytes(
    next(
        (
            group_id
            for group_id, group in enumerate(_CHARACTER_GROUPS, 1)
            if chr(byte) in group
        ),
        0,
    )
    for byte in range(256)
)
_MAX_CUE_WORDS = 4096
_CUES_PER_TEXT = 3
# Pseudocount used to smooth each word's defect rate towards the base rate.
_PRIOR_STRENGTH = 8
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Features:
    """Features for a batch of texts: a row of statistics (``shape``) and the distinct word hashes of each text."""

    shape: np.ndarray
    vocabulary: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Features:
        raw = text_bytes(texts)
        words = word_hashes(normalize_bytes(texts))
        group_ids = np.frombuffer(
            raw.values.tobytes().translate(_BYTE_TO_GROUP), np.uint8
        )
        n_bytes = np.maximum(raw.lengths, 1)
        n_words = np.maximum(words.lengths, 1)
        ratios = [
            raw.sums(group_ids == i + 1, np.int32) / n_bytes
            for i in range(len(_CHARACTER_GROUPS))
        ]
        vocabulary = words.distinct()
        trigrams = shingle_hashes(words, 3)
        ratios.append((words.lengths - vocabulary.lengths) / n_words)
        ratios.append((trigrams.lengths - trigrams.distinct().lengths) / n_words)
        return cls(
            np.column_stack(
                [*ratios, *np.sqrt(ratios), np.log(n_words), np.log(n_bytes / n_words)]
            ),
            vocabulary,
        )


@dataclass(frozen=True)
class CueWords:
    """Sorted hashes of the words most predictive of a defect, with their total and positive training text counts."""

    words: np.ndarray
    texts: np.ndarray
    faulty: np.ndarray
    base_rate: float

    def inputs(
        self, features: Features, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Build the feature matrix from each text's shape features and top cue scores.

        With ``training_labels``, word counts are leave-one-out so that a text's label does not leak into its features.
        """
        vocabulary = features.vocabulary
        top_scores = np.zeros((len(vocabulary), _CUES_PER_TEXT))
        if len(self.words):
            indices = np.minimum(
                np.searchsorted(self.words, vocabulary.values), len(self.words) - 1
            )
            matches = np.flatnonzero(self.words[indices] == vocabulary.values)
            row_ids = vocabulary.owner_of(matches)
            n_texts = self.texts[indices[matches]]
            n_positive = self.faulty[indices[matches]]
            if training_labels is not None:
                n_texts = n_texts - 1
                n_positive = n_positive - training_labels[row_ids]
            scores = _smoothed_rate(n_positive, n_texts, self.base_rate)
            scores = scores[np.lexsort((-scores, row_ids))]
            rank = np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids)
            in_top_k = rank < _CUES_PER_TEXT
            top_scores[row_ids[in_top_k], rank[in_top_k]] = scores[in_top_k]
        return np.hstack([features.shape, np.maximum(top_scores, self.base_rate) ** 2])


@dataclass(frozen=True)
class DefectModel:
    """A fitted classifier whose size does not grow with the corpus."""

    cues: CueWords
    weights: np.ndarray
    intercept: float

    def log_odds(self, features: Features) -> np.ndarray:
        return self.cues.inputs(features) @ self.weights + self.intercept


def describe(labelled_df: DataFrame) -> DataFrame:
    """Extract training features from rows with ``text`` and a ``labels`` array.

    ``family`` is a text's minimum shingle hash, which most of its near-duplicates share.
    """

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = Features.of(batch["text"])
        shingles = shingle_hashes(word_hashes(text_bytes(batch["text"])), 5)
        min_hashes = np.array(
            [shingles.row(row).min(initial=(1 << 64) - 1) for row in range(len(batch))],
            np.uint64,
        )
        return (
            batch["labels"],
            min_hashes,
            features.shape.tolist(),
            features.vocabulary.as_lists(),
        )

    schema = "labels array<int>, family long, shape array<double>, words array<long>"
    return map_slices(labelled_df, extract_features, schema)


def fit(examples: DataFrame) -> DefectModel:
    """Fit a model to a size-bounded table of ``shape``, ``words`` and ``label`` (1 for a text with the defect).

    The model is constant unless both classes are present. With no examples, it classifies every text as defect-free.
    """
    n_examples, n_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_positive + 0.1) / (n_examples + 1)
    cues = _select_cue_words(examples, base_rate)
    if n_positive in (0, n_examples):
        n_features = cues.inputs(Features.of(pa.array([""]))).shape[1]
        return DefectModel(
            cues, np.zeros(n_features), np.log(base_rate / (1 - base_rate))
        )

    def build_inputs(batch: pa.RecordBatch) -> Columns:
        words = RaggedArray(
            batch["words"].flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(batch["words"].value_lengths()),
        )
        features = Features(np.array(batch["shape"].to_pylist()), words)
        return batch["label"], cues.inputs(features, batch["label"].to_numpy()).tolist()

    table = map_slices(
        examples, build_inputs, "label int, inputs array<double>", by="words"
    ).toArrow()
    inputs = (
        table["inputs"].combine_chunks().flatten().to_numpy().reshape(n_examples, -1)
    )
    return DefectModel(
        cues, *_fit_logistic_regression(inputs, table["label"].to_numpy())
    )


def _select_cue_words(examples: DataFrame, base_rate: float) -> CueWords:
    counts = examples.select(F.explode("words").alias("word"), "label").groupBy("word")
    counts = counts.agg(
        F.count("*").alias("texts"), F.sum("label").alias("faulty")
    ).where("faulty > 1")
    score = _smoothed_rate(F.col("faulty"), F.col("texts"), base_rate)
    top_rows = counts.orderBy(score.desc(), "word").limit(_MAX_CUE_WORDS).collect()
    words, n_texts, n_positive = (
        np.array(sorted(map(tuple, top_rows)), np.int64).reshape(-1, 3).T
    )
    return CueWords(words.astype(np.uint64), n_texts, n_positive, base_rate)


def _smoothed_rate(n_positive, n_texts, base_rate: float):
    return (n_positive + _PRIOR_STRENGTH * base_rate) / (n_texts + _PRIOR_STRENGTH)


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept by Newton's method, using standardised inputs and a ridge penalty."""
    mean = inputs.mean(axis=0)
    scale = np.maximum(inputs.std(axis=0), 0.02)
    design = np.column_stack([(inputs - mean) / scale, np.ones(len(inputs))])
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, design @ candidate * (1 - 2 * labels)).sum()
            + _RIDGE_PENALTY * candidate @ candidate / 2
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + _RIDGE_PENALTY * weights
        )
        weights = min((weights - step / 2**halvings for halvings in range(5)), key=loss)
    return weights[:-1] / scale, weights[-1] - weights[:-1] @ (mean / scale)
