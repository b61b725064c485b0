"""Shared column expressions for tokenization, sentence splitting and phrase matching."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
)

from storelens.functions.expressions import constant_array

PREVIEW_LENGTH = 200

# English stop words, excluded from keywords.
STOP_WORDS = tuple(
    """a about after an and any are as at be before by can did do does each every for from how i if in is it
    its many me no not of on only or our per s since that the then this to was what when where which who
    will with you""".split()
)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def fold_case(text: Column | str) -> Column:
    """Lowercase text, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters and digits. Null input returns an empty array."""
    return regexp_extract_all(fold_case(text), lit(r"[\p{L}\p{N}]+"), 0)


def extract_keywords(text: Column | str) -> Column:
    """Return the distinct tokens, excluding stop words."""
    return array_except(tokens(text), constant_array(STOP_WORDS))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # The lookbehind keeps matching linear on long runs of internal whitespace.
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def split_sentences(text: Column | str) -> Column:
    """Split text at newlines and after sentence-ending punctuation, dropping blank sentences."""
    sentences = split(text, r"(?<=[.!?])\s+|(?<=[。！？])|\n")
    return array_remove(
        transform(sentences, lambda sentence: trim_whitespace(sentence)), ""
    )


def preview(text: Column | str) -> Column:
    """Truncate text to ``PREVIEW_LENGTH`` characters for display."""
    return substring(text, 1, PREVIEW_LENGTH)


def normalize_phrases(phrases: Column | str) -> Column:
    """Lowercase and deduplicate phrases, dropping empty and null entries. Null input returns an empty array."""
    lowercased = transform(coalesce(phrases, array()), lambda phrase: fold_case(phrase))
    return array_remove(array_distinct(lowercased), "")


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the phrases as a literal substring."""
    return reduce(or_, (text.contains(phrase) for phrase in phrases), lit(False))
