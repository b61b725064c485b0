"""Strictly typed access to JSON through the VARIANT type.

Unlike ``from_json``, a variant distinguishes a missing key from a null value and the number 1 from the string "1".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    get,
    is_variant_null,
    isnotnull,
    lit,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from storelens.functions.expressions import evaluate_once


def parse_json_strict(text: Column | str) -> Column:
    """Parse JSON text into a variant, returning null for invalid JSON.

    Objects with duplicate keys are valid only if the session allows them, which ``with_parsed_json`` ensures.
    """
    # The parser ignores anything after the first value, so wrap the text in an array with its hash as a sentinel.
    # The text cannot contain its own hash, so the sentinel is the second element only if there is no trailing content.
    sentinel = xxhash64(text).cast("string")
    parsed = get_array(
        try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]"))), "$"
    )

    def unwrap_if_valid(values: Column) -> Column:
        return when(
            (size(values) == 2) & (get_as_text(get(values, 1), "$") == sentinel),
            get_variant(values[0], "$"),
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def with_parsed_json(df: DataFrame, output_col: str, text: Column | str) -> DataFrame:
    """Add a ``parse_json_strict`` column that is evaluated once per row, even if downstream filters reference it.

    For duplicate keys, the last value is kept. Spark only exposes this as a config read at query execution time,
    so this function enables ``spark.sql.variant.allowDuplicateKeys`` on the DataFrame's session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(output_col, evaluate_once(parse_json_strict(text)))


def get_variant(variant: Column | str, path: str) -> Column:
    """Return the value at ``path``: SQL null if the path is missing, variant null if it holds JSON null."""
    return try_variant_get(variant, path, "variant")


def is_object(variant: Column | str) -> Column:
    return isnotnull(try_variant_get(variant, "$", "struct<>"))


def is_json_null(variant: Column | str, path: str) -> Column:
    """Check whether ``path`` exists and holds JSON null. The result is never null."""
    return is_variant_null(get_variant(variant, path))


def get_array(variant: Column | str, path: str) -> Column:
    """Return the value at ``path`` as an array of variants, or null if it is not an array."""
    return try_variant_get(variant, path, "array<variant>")


def get_as_text(variant: Column | str, path: str) -> Column:
    """Return the string at ``path``, or the JSON text of any other value. Return null if missing or JSON null."""
    return try_variant_get(variant, path, "string")


def get_string(variant: Column | str, path: str) -> Column:
    """Return the value at ``path`` if it is a string, otherwise null."""
    return when(_get_type(variant, path) == "STRING", get_as_text(variant, path))


def get_integer(variant: Column | str, path: str) -> Column:
    """Return the value at ``path`` as an int if it is an integer or a string of digits, otherwise null."""
    is_integer = (_get_type(variant, path) == "BIGINT") | get_string(
        variant, path
    ).rlike(r"\A[0-9]+\z")
    return when(is_integer, try_variant_get(variant, path, "int"))


def _get_type(variant: Column | str, path: str) -> Column:
    return schema_of_variant(get_variant(variant, path))
