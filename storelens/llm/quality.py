"""Quality filtering based on repetition statistics and on similarity to trusted text relative to the whole corpus.

Two multinomials over hashed n-grams are fitted, one on the trusted documents and one on all documents. A text's score
is their log-likelihood ratio, averaged over its n-grams (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). A fixed threshold replaces resampling, so the result is deterministic.

Fitting shuffles one row per bucket per task. The fitted weights are inlined as a literal, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from storelens.functions.expressions import bind, evaluate_once
from storelens.llm.columns import (
    ngram_hashes,
    index_range,
    null_to_empty,
    whitespace_tokens,
)

NUM_BUCKETS = 1 << 14
# Prose scores near zero because it dominates both the corpus and the trusted set, while junk scores below -1. The
# midpoint leaves a margin for languages with few trusted documents.
QUALITY_THRESHOLD = -0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
# Additive smoothing for each bucket's observed and expected trusted counts, so rare buckets get weights near zero.
_PRIOR_COUNT = 4
BROADCAST_IDS = 1_000_000
# Above BROADCAST_IDS, the ids are broadcast as a single-hash Bloom filter of at most this many 64-bit rows.
_SIEVE_SLOTS = 1 << 20


def fit_log_ratios(
    documents: DataFrame, trusted_ids: DataFrame, buckets: int = NUM_BUCKETS
) -> list[float]:
    """Return, per bucket, the natural log of its share of trusted n-grams divided by its share of all n-grams.

    ``documents`` must have ``doc_id`` and ``text`` columns. Duplicates and nulls in ``trusted_ids`` are ignored.
    If there are no trusted words, all log ratios are zero and only the base rules reject documents.
    """
    bucket_counts = (
        _with_trusted_flag(documents.select("doc_id", "text"), trusted_ids)
        .select(
            "trusted",
            evaluate_once(whitespace_tokens(null_to_empty("text"))).alias("words"),
        )
        .select("*", explode(index_range(size("words"))).alias("at"))
        .select(
            "trusted",
            explode(array(*_ngram_buckets_at(col("words"), col("at"), buckets))).alias(
                "bucket"
            ),
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
        .collect()
    )
    corpus_counts, trusted_counts = np.zeros((2, buckets))
    for row in bucket_counts:
        corpus_counts[row.bucket], trusted_counts[row.bucket] = row.raw, row.target
    expected_counts = corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1)
    return (
        np.log((trusted_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))
        .round(4)
        .tolist()
    )


def evaluate_quality(
    documents: DataFrame,
    log_ratios: Sequence[float],
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and the following quality metrics for every input row, including duplicates and null ids.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their code points. Zero for null text.
    - ``n_symbols``: number of markup and noise characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a five-word window that occurs more than once in the text.
    - ``base_failed``: the text has fewer than ten words, or more than 20% of them are repeated.
    - ``kept``: the base rules pass and ``log_ratio`` is at least the threshold.
    - ``log_ratio``: mean log ratio over the text's n-grams, or zero if it has no words.

    Texts are never truncated, and empty input produces no rows.
    """
    return documents.select(
        "doc_id",
        inline(array(_evaluate_text(null_to_empty("text"), log_ratios, threshold))),
    )


def filter_quality_documents(
    documents: DataFrame,
    log_ratios: Sequence[float],
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``."""
    return documents.filter(
        _evaluate_text(null_to_empty("text"), log_ratios, threshold)["kept"]
    )


def _with_trusted_flag(texts: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add a ``trusted`` flag (true or null). With too many ids to broadcast, only Bloom filter matches are shuffled."""
    trusted_lookup = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    if trusted_ids.count() <= BROADCAST_IDS:
        return texts.join(broadcast(trusted_lookup), "doc_id", "left")
    hash_expr = "xxhash64(string(doc_id))"
    slot = expr(f"pmod({hash_expr}, {_SIEVE_SLOTS})")
    bit_mask = expr(f"shiftleft(1L, int({hash_expr} >>> 58))")
    bloom_filter = broadcast(
        trusted_lookup.groupBy(slot.alias("slot")).agg(bit_or(bit_mask).alias("bits"))
    )
    might_match = (
        isnotnull("doc_id")
        & (slot == col("slot"))
        & (col("bits").bitwiseAND(bit_mask) != 0)
    )
    candidates, unmatched = (
        texts.join(bloom_filter, might_match, how) for how in ("left_semi", "left_anti")
    )
    return candidates.join(trusted_lookup, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _ngram_buckets_at(words: Column, idx: Column, buckets: int) -> list[Column]:
    """Return the hash buckets of the unigram, bigram and two-character suffix that end at word ``idx``.

    The suffix generalises when whole words are too rare to count, as with all-caps text and stray symbols.
    """
    word = words[idx]
    hashes = (
        F.hash(word),
        F.hash(get(words, idx - 1), word, lit(2)),
        F.hash(substring(word, -2, 2), lit(0)),
    )
    return [pmod(value, lit(buckets)) for value in hashes]


def _evaluate_text(
    text: Column, log_ratios: Sequence[float], threshold: float
) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": bind(
                ngram_hashes(words, REPEAT_WINDOW), _count_repeated_words
            ),
        }
        score = _mean_log_ratio(words, log_ratios).alias("log_ratio")
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()), score
        )

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        is_kept = ~base_failed & (metrics["log_ratio"] >= threshold)
        result = (
            metrics.dropFields("log_ratio")
            .withField("base_failed", base_failed)
            .withField("kept", is_kept)
        )
        return result.withField("log_ratio", metrics["log_ratio"])

    return bind(bind(whitespace_tokens(text), compute_metrics), apply_rules)


def _mean_log_ratio(words: Column, log_ratios: Sequence[float]) -> Column:
    # The optimizer constant-folds this into a single array literal.
    weights = split(lit(",".join(map(str, log_ratios))), ",").cast("array<double>")

    def sum_word_scores(weight_lookup: Column) -> Column:
        def add_word_score(acc: Column, idx: Column) -> Column:
            ngram_weights = [
                weight_lookup[bucket]
                for bucket in _ngram_buckets_at(words, idx, len(log_ratios))
            ]
            return acc + reduce(add, ngram_weights) / float(len(ngram_weights))

        return aggregate(index_range(size(words)), lit(0.0), add_word_score)

    return bind(weights, sum_word_scores) / greatest(size(words), lit(1))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows with a duplicate hash. Sorting keeps this fast on very long texts."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, idx: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, idx - 1)["hash"],
                get(sorted_windows, idx + 1)["hash"],
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, idx: least(start - get(starts, idx - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, words: acc + words)

    indexed_windows = transform(
        windows, lambda value, idx: struct(value.alias("hash"), idx.alias("start"))
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        bind(
            bind(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )
