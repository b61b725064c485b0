"""Language-model scoring: compute each document's code length under a PPM model pretrained on the corpus.

The model keeps every context in the training text and is never collected on a single node. Its subtrees are
distributed across the cluster, and each document shard looks up the costs of its distinct n-grams.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, zeroifnull

from storelens.llm.arrays import (
    EncodedTexts,
    encode,
    hash_strings,
    split_lowercase_words,
)
from storelens.llm.ppm import extract_byte_ngrams, validate_order, compute_ngram_costs
from storelens.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from storelens.operators.frames import materialize

ORDER = 4
_SCORES_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, bits double,
    size bigint, kinds double"""


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = ORDER,
    shard_bytes: int = 2 * SHARD_BYTES,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Returns per ``doc_id``:
    ``held_out``; ``n_tokens``; ``n_known``, how many of those occur in training; ``train_tokens``, the training total;
    ``base_score``, the log10 probability under an add-one smoothed unigram baseline; ``score``, the PPM log10
    probability of the space-joined words and the end token; and that code length as ``bits_per_byte``.

    Null text is treated as empty and has only the end token. Without training text, every byte costs eight bits. Rows
    with a null id are dropped, and duplicate ids keep the first text in byte order. Texts are never truncated, and
    empty input returns no rows.
    """
    validate_order(order)
    shards = ShardedCorpus(
        documents,
        coalesce(held_out, lit(False)).alias("held_out"),
        shard_bytes=shard_bytes,
    )

    def count_training_tokens(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        tokens = _encode_tokens(split_lowercase_words(shard.rows["text"]))
        return hash_strings(tokens.distinct), tokens.counts(_training_mask(shard))

    def count_training_ngrams(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _encode_ngrams(split_lowercase_words(shard.rows["text"]), order)
        return ngrams.distinct.to_numpy(), ngrams.counts(_training_mask(shard))

    def score_shard(shard: Shard) -> dict:
        words = split_lowercase_words(shard.rows["text"])
        tokens = _encode_tokens(words)
        ngrams = _encode_ngrams(words, order)
        counts = shard.reply("counts", hash_strings(tokens.distinct), np.int64)
        return {
            "doc_id": shard.rows["doc_id"],
            "held_out": shard.rows["held_out"],
            "n_tokens": np.diff(tokens.offsets),
            "n_known": tokens.sums(counts > 0).astype(np.int64),
            "log_counts": tokens.sums(np.log10(counts + 1)),
            "bits": ngrams.sums(
                shard.reply("prices", ngrams.distinct.to_numpy(), np.float32)
            ),
            "size": np.diff(ngrams.offsets),
            # Each token's 1 / count sums to one over its training occurrences, so the total is the vocabulary size.
            "kinds": tokens.sums(1 / np.maximum(counts, 1)),
        }

    token_counts = shards.census(count_training_tokens)
    ngram_counts = shards.census(count_training_ngrams, width=order + 1)
    ngram_costs = compute_ngram_costs(
        materialize(ngram_counts.table().withColumn("model", lit(0))), 1, order
    )
    scores = materialize(
        shards.map(
            score_shard,
            _SCORES_SCHEMA,
            counts=token_counts.totals(),
            prices=ngram_counts.lookup(ngram_costs),
        )
    )
    train_stats = scores.filter("NOT held_out").agg(
        zeroifnull(F.sum("n_tokens")), zeroifnull(F.sum("kinds"))
    )
    train_tokens, vocab_size = train_stats.first()
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            - col("n_tokens") * math.log10(train_tokens + round(vocab_size) + 1)
        ).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        expr("bits / size").alias("bits_per_byte"),
    )


def _training_mask(shard: Shard) -> np.ndarray:
    return ~shard.rows["held_out"].to_numpy(zero_copy_only=False)


def _encode_tokens(words: pa.ListArray) -> EncodedTexts:
    """Encode each text's words and append an end-of-text token, represented by the empty string."""
    ids, offsets, vocabulary = encode(words.values, words.offsets.to_numpy())
    ids_with_eos = np.insert(ids, offsets[1:], len(vocabulary))
    vocabulary_with_eos = pa.concat_arrays(
        [vocabulary, pa.array([""], vocabulary.type)]
    )
    return EncodedTexts(
        ids_with_eos, offsets + np.arange(len(offsets)), vocabulary_with_eos
    )


def _encode_ngrams(words: pa.ListArray, order: int) -> EncodedTexts:
    return extract_byte_ngrams(
        pc.binary_join(words, pa.scalar(" ", words.type.value_type)), order
    )
