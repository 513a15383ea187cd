"""Strict JSON parsing for whole documents and individual variant values.

A variant distinguishes a missing key (SQL null) from an explicit JSON null, and a number from a numeric string.
A typed ``from_json`` field does neither, but is cheaper, so each decoder chooses per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text representations of non-finite doubles in JSON.
NON_FINITE_NAMES = ("NaN", "Infinity", "-Infinity")

_SENTINEL_FIELD = "_seal"


def with_json_object(df: DataFrame, column: str, fields: str) -> DataFrame:
    """Parse ``fields`` from a column into ``document``, which is null unless the input is a single UTF-8 JSON object.

    The parser continues after a field fails to convert, even when the cause is a syntax error. Records flagged as
    corrupt are therefore parsed again without ``fields`` to check their syntax. Passing the first result through a
    generator stops the optimizer from duplicating the parse in every filter and projection that uses a field.
    """
    # JSON objects may have duplicate keys, in which case the last value is used. Variants need this enabled explicitly.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.try_validate_utf8(F.col(column).cast("string"))
    documents = F.col("documents")
    is_well_formed = (
        F.col("trouble").isNull() | _parse_with_sentinels(text)["trouble"].isNull()
    )
    has_start_sentinel, has_end_sentinel = (
        F.get(documents, index)[_SENTINEL_FIELD] == F.col(_SENTINEL_FIELD)
        for index in (0, 2)
    )
    is_single_object = (
        (F.array_size(documents) == 3)
        & has_start_sentinel
        & has_end_sentinel
        & is_well_formed
    )
    return (
        df.withColumn(_SENTINEL_FIELD, F.xxhash64(column).cast("string"))
        .select("*", F.inline(F.array(_parse_with_sentinels(text, fields))))
        .withColumn("document", F.when(is_single_object, F.get(documents, 1)))
        .drop("documents", "trouble", _SENTINEL_FIELD)
    )


def _parse_with_sentinels(text: Column, *fields: str) -> Column:
    """Parse text as an array element between two sentinels, because ``from_json`` ignores trailing content.

    Both sentinels contain a hash of the text, so input that closes the array early cannot forge them.
    """
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":'), _SENTINEL_FIELD, F.lit("}"))
    return F.from_json(
        F.concat(
            F.lit('{"documents":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        ),
        f"documents array<struct<{', '.join([*fields, f'{_SENTINEL_FIELD}: string'])}>>, trouble string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "trouble"},
    )


def reparse_field(text: Column, key: str, data_type: str = "variant") -> Column:
    """Reparse one field of a JSON object, for the rare cases where the cheaper first parse is ambiguous."""
    return F.from_json(text.cast("string"), f"`{key}` {data_type}")[key]


def get_field(value: Column, path: str) -> Column:
    """Return the variant at a dotted key path, or null if a key is missing or its parent is not an object."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def object_keys(value: Column) -> Column:
    """Return the sorted keys of a JSON object, or null for any other value."""
    return F.sort_array(F.map_keys(value.try_cast("map<string, variant>")))


def as_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def may_lose_formatting(value: Column) -> Column:
    """Check whether a variant's text may differ from its source JSON: variants sort keys and drop trailing zeros."""
    return ~F.schema_of_variant(value).isin("STRING", "VOID", "BIGINT", "BOOLEAN")


def as_text(value: Column, raw_text: Column) -> Column:
    """Return strings and nulls unchanged and other values as compact JSON, falling back to ``raw_text`` if needed.

    The parser that produces ``raw_text`` rewrites large and small decimals in scientific notation.
    """
    variant_text = value.cast("string")
    has_added_exponent = F.schema_of_variant(value).startswith(
        "DECIMAL"
    ) & raw_text.contains("E")
    fallback_text = F.when(
        has_added_exponent, F.regexp_replace(F.to_json(value), r"^-?\d+$", "$0.0")
    ).otherwise(raw_text)
    return F.when(may_lose_formatting(value), fallback_text).otherwise(variant_text)


def as_integer(value: Column, data_type: str = "bigint") -> Column:
    """Extract a JSON integer (no fraction or exponent) that fits ``data_type``, returning null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def as_double(value: Column) -> Column:
    """Cast a JSON number, including unquoted NaN and Infinity, to double, returning null for any other value."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_double_or_name(value: Column) -> Column:
    """Like :func:`as_double`, but also accept quoted NaN, Infinity and -Infinity."""
    return F.coalesce(
        as_double(value),
        F.when(as_string(value).isin(*NON_FINITE_NAMES), value.try_cast("double")),
    )
