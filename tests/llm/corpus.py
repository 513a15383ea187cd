"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_id",
    "row_tag",
    "id",
    "start",
    "kept",
    "count",
    "kept_0",
    "spans",
    "row",
    "n_removed",
    "a.b `c`",
)


def random_words(seed: object, n_words: int) -> list[str]:
    """Generate seeded random words in which repeated sequences are highly unlikely."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]


def random_sentence(seed: object, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def replace_words(words: list[str], *positions: int, mark: object = "") -> str:
    """Join the words into a text, replacing those at `positions` with random words seeded by `mark`."""
    return " ".join(
        random_words((mark, i), 1)[0] if i in positions else word
        for i, word in enumerate(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], **columns: list
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows plus the conflicting columns. `lang` and `source` default to null."""
    rows = list(rows)
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(columns.get(name, [None] * len(rows)), pa.string())
            for name in ("lang", "source")
        },
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(arrays))


def edge_case_rows(long_words: int = 60_000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts; null, negative and reused IDs; and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, random_sentence("long", long_words)),
        (None, random_sentence("no id", 90)),
        (None, None),
        (-5, "one 🏃 \x00   two\x1c"),
        (6, random_sentence("reused id", 90)),
        (6, random_sentence("reused id again", 90)),
        (7, random_sentence("repeated", 90)),
        (7, random_sentence("repeated", 90)),
    ]


def stored_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_extra_columns_preserved(df: DataFrame, *output_columns: str) -> None:
    """Assert that the conflicting columns, other than `output_columns`, pass through unchanged."""
    table = df.toArrow()
    assert all(
        set(table[name].to_pylist()) == {"extra"}
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )
