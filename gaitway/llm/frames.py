"""DataFrame helpers that corpus operators use to key rows and pass them to NumPy in size-limited slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaitway.llm.arrays import run_starts

Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterable[pa.RecordBatch]

# Key rows by id and text hash so that different texts stay distinct even with null or duplicate ids.
ROW_KEY = ["row_id", "row_tag"]
ROW_KEY_SCHEMA = "row_id long, row_tag long"

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_MAX_ROW_ID = (1 << 63) - 1
# Small enough for NumPy's temporary arrays to fit in the CPU cache.
_SLICE_SIZE = 1 << 18
_REUSED_BYTES = 24 << 20


def row_key() -> list[Column]:
    """Return the row key columns for a DataFrame with ``doc_id`` and ``text``. Keys sort by id, nulls last."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ROW_ID)).alias("row_id"),
        F.xxhash64(F.isnull("doc_id"), F.isnull("text"), "text").alias("row_tag"),
    ]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a key, for joining back to a DataFrame that may be skewed on that key.

    Spark can apply skew-join optimisation only if neither side is already partitioned by the join key. Returning
    the key as an aggregate hides the partitioning from the planner.
    """
    return (
        df.groupBy(F.col(key).alias("group"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("group")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Freeing a large block makes the C allocator retain freed memory, which avoids page faults on every slice.
        np.empty(_REUSED_BYTES, np.uint8)
        for columns in func(batches):
            arrays = [
                _as_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    by: str = "text",
) -> DataFrame:
    """Apply a function to slices of rows, limiting the total length of column ``by`` in each slice."""
    return map_batches(df, lambda batches: map(func, iter_slices(batches, by)), schema)


def iter_slices(
    batches: Batches, by: str = "text", size: int = _SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices in which the total length of column ``by`` exceeds ``size`` by at most one row."""
    for batch in batches:
        slice_starts = run_starts(np.cumsum(_value_lengths(batch[by]) + 1) // size)
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_group_slices(
    batches: Batches, key: str, by: str, size: int = _SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice like ``iter_slices`` without splitting groups. Requires bounded groups, sorted by a numeric key."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = run_starts(batch[key].to_numpy())
        slice_starts = group_starts[
            run_starts(np.cumsum(_value_lengths(batch[by]) + 1)[group_starts] // size)
        ]
        for start, end in pairwise(slice_starts):
            yield batch.slice(start, end - start)
        remainder = (
            batch.take(np.arange(slice_starts[-1], len(batch))) if len(batch) else None
        )
    if remainder is not None:
        yield remainder


def with_computed_columns(
    docs_df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    source_col: Column | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add the columns computed by ``func`` to ``docs_df``, replacing existing columns of the same name.

    ``func`` receives ``source_col`` (the sanitized text by default) as ``text``, plus the columns of ``facts``.
    ``facts`` must have at most one row per row key. It is left-joined, so its columns are null for unmatched rows.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = {
        f"kept_{i}": name
        for i, name in enumerate(docs_df.columns)
        if name.lower() not in computed_schema.names
    }
    input_cols = [named(name).alias(alias) for alias, name in passthrough_cols.items()]
    input_cols.append(
        sanitized_text() if source_col is None else source_col.alias("text")
    )
    if facts is None:
        input_df = docs_df.select(*input_cols)
    else:
        input_df = (
            docs_df.select(*input_cols, *row_key())
            .join(facts, ROW_KEY, "left")
            .drop(*ROW_KEY)
        )
    output_schema = StructType(
        input_df.schema.fields[: len(passthrough_cols)] + computed_schema.fields
    )
    result_df = map_slices(
        input_df,
        lambda batch: [*batch.columns[: len(passthrough_cols)], *func(batch)],
        output_schema,
    )
    existing_names = [
        name.lower() if name.lower() in computed_schema.names else name
        for name in docs_df.columns
    ]
    column_order = dict.fromkeys(existing_names + computed_schema.names)
    return result_df.toDF(*passthrough_cols.values(), *computed_schema.names).select(
        *map(named, column_order)
    )


def filter_by_row_keys(
    docs_df: DataFrame, keys_df: DataFrame, how: str, deduplicate: bool = False
) -> DataFrame:
    """Filter rows with a ``left_semi`` or ``left_anti`` join on the row key, optionally deduplicating by that key."""
    keyed_df = docs_df.select(F.struct("*").alias("row"), *row_key())
    keyed_df = keyed_df.dropDuplicates(ROW_KEY) if deduplicate else keyed_df
    return keyed_df.join(keys_df.select(ROW_KEY), ROW_KEY, how).select("row.*")


def _value_lengths(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64)


def _as_array(column: pa.Array | np.ndarray | list, data_type: pa.DataType) -> pa.Array:
    if isinstance(column, pa.Array):
        return column if column.type == data_type else column.cast(data_type)
    if isinstance(column, np.ndarray) and column.dtype == np.uint64:
        column = column.view(np.int64)
    return pa.array(column, data_type)
