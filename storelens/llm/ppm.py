"""Byte-level prediction by partial matching (PPM) with a static model (Cleary and Witten 1984; Moffat 1990).

Each byte is predicted from the longest known preceding context. If the byte was never seen in that context, an escape
is coded and the model backs off to the next shorter context, excluding the bytes the longer one has ruled out. The
escape count is the number of distinct bytes seen in the context (method C). Below the empty context, all remaining
bytes are equally likely. The byte 0xFF, which never occurs in UTF-8, pads the start of a text and marks its end.

Because the model is static, a byte's cost depends only on its n-gram: the longest context plus the byte, packed into
one integer. Each distinct n-gram is therefore scored once, and a text's code length is the sum of its n-gram costs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright, xxhash64

from storelens.llm.arrays import (
    EncodedTexts,
    to_binary_array,
    to_byte_buffer,
    encode,
    run_offsets,
    sum_by_key,
)
from storelens.session import compute_task_count

BOUNDARY_BYTE = b"\xff"
MAX_ORDER = 6
# The trie is partitioned by the last two context bytes. The levels above that have at most 65,536 n-grams.
_TOP_LEVELS = 2
# Subtrees are scored in shards ("forests"). These bound the average number of costs computed per shard.
_SMALLEST_FOREST = 10_000
_LARGEST_FOREST = 500_000

NgramCounts = tuple[np.ndarray, np.ndarray]


class _TrieLevel(NamedTuple):
    """Trie nodes at one depth. ``ruled_out`` is the exclusion count: the total count of a node's bytes in its parent."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    ruled_out: np.ndarray


class ContextTrie:
    """Context trie, keyed from the most recent byte backwards and stored as sorted arrays per depth.

    Built from full-length n-gram counts. If ``top`` (the global byte bigram counts) is given, it can be built from a
    subset of subtrees and still return the same costs for their n-grams as the full trie.
    """

    def __init__(
        self, ngram_counts: NgramCounts, order: int, top: NgramCounts | None = None
    ):
        self._levels: list[_TrieLevel] = []
        for depth in range(order + 1):
            source_ngrams, source_counts = (
                top if top is not None and depth < _TOP_LEVELS else ngram_counts
            )
            ngrams, counts, _ = sum_by_key(
                _last_bytes(source_ngrams, depth + 1), source_counts
            )
            node_offsets = run_offsets(ngrams >> 8)
            parent_counts = np.ones_like(counts)
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(ngrams, depth))
                ]
            totals, excluded_counts = (
                np.add.reduceat(values, node_offsets[:-1])
                for values in (counts, parent_counts)
            )
            self._levels.append(
                _TrieLevel(
                    ngrams,
                    counts,
                    ngrams[node_offsets[:-1]] >> 8,
                    totals,
                    np.diff(node_offsets),
                    excluded_counts,
                )
            )

    def prices(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each n-gram's last byte given its context."""
        bits, excluded_counts = np.zeros((2, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(is_pending)
            context_found, node_idx = _search_sorted(
                level.contexts, _last_bytes(ngrams[rows] >> 8, depth)
            )
            rows = rows[context_found]
            ngram_found, ngram_idx = _search_sorted(
                level.grams, _last_bytes(ngrams[rows], depth + 1)
            )
            weights = level.symbols[node_idx]
            total_weights = level.totals[node_idx] - excluded_counts[rows] + weights
            weights[ngram_found] = level.counts[ngram_idx]
            bits[rows] += np.log2(total_weights / weights)
            excluded_counts[rows] = level.ruled_out[node_idx]
            is_pending[rows[ngram_found]] = False
        bits[is_pending] += np.log2(256 - excluded_counts[is_pending])
        return bits.astype(np.float32)


def validate_order(order: int) -> None:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"A context has 1 to {MAX_ORDER} bytes")


def extract_byte_ngrams(texts: pa.Array, order: int) -> EncodedTexts:
    """Extract one n-gram per byte of each text, plus one for its end marker."""
    padded_texts = pc.binary_join_element_wise(
        BOUNDARY_BYTE * order, texts.cast(pa.binary()), BOUNDARY_BYTE, b""
    )
    data, offsets = to_byte_buffer(padded_texts)
    sliding_windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 0)), strides=(1,))
    is_predicted = np.ones(len(data), bool)
    is_predicted[offsets[:-1, None] + np.arange(order)] = False
    ngrams = _last_bytes(sliding_windows[is_predicted], order + 1)
    return encode(pa.array(ngrams), offsets - order * np.arange(len(offsets)))


def get_model_counts(table: pa.Table, model_id: int) -> NgramCounts:
    """Return one model's observed n-grams and their counts from a ``(model, key, count)`` table."""
    model_rows = table.filter((pc.field("model") == model_id) & (pc.field("count") > 0))
    return model_rows["key"].to_numpy(), model_rows["count"].to_numpy()


def compute_ngram_costs(counts: DataFrame, num_models: int, order: int) -> DataFrame:
    """Map ``(model, key, count)`` to ``(key, value)``: each n-gram's cost in bits under every model, as float32 values.

    N-grams that only need scoring have a count of zero. No task holds a full trie: the number of shards grows with the
    number of n-grams, and a subtree has at most ``256 ** (order - 1)`` n-grams per model. ``counts`` is scanned twice.
    """
    bigram_key = col("key").bitwiseAND((1 << 8 * _TOP_LEVELS) - 1).alias("key")
    subtree_key = shiftright("key", 8).bitwiseAND((1 << 8 * _TOP_LEVELS) - 1)
    bigram_counts = (
        counts.groupBy("model", bigram_key)
        .agg(F.sum("count").alias("count"), count("*").alias("grams"))
        .toArrow()
    )
    broadcast_bigrams = counts.sparkSession.sparkContext.broadcast(
        [get_model_counts(bigram_counts, model_id) for model_id in range(num_models)]
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        ngrams = np.sort(pc.unique(shard["key"]).to_numpy())
        tries = (
            ContextTrie(get_model_counts(shard, model_id), order, bigrams)
            for model_id, bigrams in enumerate(broadcast_bigrams.value)
        )
        return pa.table(
            {
                "key": ngrams,
                "value": to_binary_array(
                    np.column_stack([trie.prices(ngrams) for trie in tries])
                ),
            }
        )

    num_costs = num_models * int(bigram_counts["grams"].to_numpy().sum())
    num_shards = compute_task_count(
        counts.sparkSession, num_costs, _SMALLEST_FOREST, _LARGEST_FOREST
    )
    shard_id = pmod(xxhash64(subtree_key), lit(num_shards))
    return (
        counts.withColumn("forest", shard_id)
        .groupBy("forest")
        .applyInArrow(score_shard, "key bigint, value binary")
    )


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values``, and the positions of those matches."""
    positions = np.searchsorted(sorted_values, queries)
    found = positions < len(sorted_values)
    found[found] = sorted_values[positions[found]] == queries[found]
    return found, positions[found]
