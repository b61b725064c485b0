"""Column expressions that the operators without Python share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    lower,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def whitespace_tokens(text: Column | str) -> Column:
    """The runs between ASCII white space."""
    return array_remove(split(text, r"\s+"), "")


def alphanumeric_tokens(text: Column | str) -> Column:
    """The runs of letters and digits, in lower case."""
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), "")


def index_range(count: Column) -> Column:
    """0 to ``count`` - 1; none if the count is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def ngram_hashes(words: Column, length: int) -> Column:
    """A hash of each run of ``length`` words. Pass a bound value, as it is used in a loop."""
    return transform(
        index_range(size(words) - (length - 1)),
        lambda at: xxhash64(F.slice(words, at + 1, length)),
    )
