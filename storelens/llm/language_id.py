"""Language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storelens.llm.arrays import EncodedTexts, split_batches
from storelens.llm.columns import null_to_empty
from storelens.llm.ppm import (
    ContextTrie,
    extract_byte_ngrams,
    validate_order,
    get_model_counts,
    compute_ngram_costs,
)
from storelens.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from storelens.llm.sharing import broadcast_with_code
from storelens.operators.frames import materialize

UNDETERMINED = "und"
ORDER = 3
MAX_LANGUAGES = 10_000
# About 50 MB of tries.
MAX_BROADCAST_NGRAMS = 1_000_000
_PREDICTIONS_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, bits_per_byte double"
)


class LanguageModels(NamedTuple):
    """Per-language n-gram counts. ``counts`` has ``(model, key, count)``, where ``model`` indexes ``languages``."""

    languages: list[str]
    counts: DataFrame
    order: int


def fit_language_models(labelled_df: DataFrame, order: int = ORDER) -> LanguageModels:
    """Count the n-grams in ``text`` per ``lang``. Rows with a null in either are skipped; duplicates are counted."""
    validate_order(order)
    examples = labelled_df.select("lang", "text").dropna()
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot be naming languages"
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SHARD_BYTES):
            model_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for model_id in np.unique(model_ids):
                ngrams = extract_byte_ngrams(
                    batch["text"].filter(model_ids == model_id), order
                )
                counts = np.bincount(ngrams.ids)
                yield pa.record_batch(
                    {
                        "model": np.full(len(counts), model_id),
                        "key": ngrams.distinct,
                        "count": counts,
                    }
                )

    partial_counts = examples.mapInArrow(
        count_ngrams, "model int, key bigint, count bigint"
    )
    counts = partial_counts.groupBy("model", "key").agg(F.sum("count").alias("count"))
    return LanguageModels(languages, materialize(counts), order)


def identify_languages(
    documents: DataFrame,
    models: LanguageModels,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return ``lang_pred``, its posterior probability as ``score``, and its ``bits_per_byte`` for each ``doc_id``.

    Ties are broken alphabetically by language. If a text is null or has no letters, or no language was trained, the
    result is ``und`` with a score of zero and null ``bits_per_byte``. Rows with a null id are dropped. Duplicate ids
    produce one row per distinct result. Texts are never truncated, and empty input returns no rows.

    Models with up to ``max_broadcast_ngrams`` n-grams in total are broadcast to avoid shuffling the texts. Larger
    ones stay distributed, and each shard looks up the costs of its n-grams. Both paths give the same result.
    """
    languages, counts, order = models
    texts = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).dropna()
    if not languages:
        undetermined_exprs = (
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            "CAST(NULL AS double) AS bits_per_byte",
        )
        return (
            texts.select("doc_id").distinct().selectExpr("doc_id", *undetermined_exprs)
        )
    if counts.count() > max_broadcast_ngrams:
        return _identify_in_shards(texts, models)
    counts_table = counts.toArrow()
    tries = [
        ContextTrie(get_model_counts(counts_table, model_id), order)
        for model_id in range(len(languages))
    ]
    broadcast_tries = broadcast_with_code(documents.sparkSession, tries)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SHARD_BYTES):
            ngrams = extract_byte_ngrams(batch["text"], order)
            costs = [
                trie.prices(ngrams.distinct.to_numpy())
                for trie in broadcast_tries.value
            ]
            yield pa.record_batch(_predict_languages(batch, ngrams, costs, languages))

    return texts.mapInArrow(predict_batches, _PREDICTIONS_SCHEMA).distinct()


def _identify_in_shards(texts: DataFrame, models: LanguageModels) -> DataFrame:
    languages, counts, order = models

    def get_lookup_keys(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        ngrams = extract_byte_ngrams(shard.rows["text"], order).distinct.to_numpy()
        return ngrams, np.zeros_like(ngrams)

    def predict_shard(shard: Shard) -> dict:
        ngrams = extract_byte_ngrams(shard.rows["text"], order)
        costs = shard.reply(
            "prices", ngrams.distinct.to_numpy(), (np.float32, (len(languages),))
        )
        return _predict_languages(shard.rows, ngrams, costs.T, languages) | {
            "doc_id": shard.rows["own_id"]
        }

    # Shards keep only one text per id, so give each (doc_id, text) pair a surrogate key.
    shards = ShardedCorpus(
        texts.selectExpr(
            "xxhash64(doc_id, text) AS doc_id", "text", "doc_id AS own_id"
        ),
        col("own_id"),
    )
    ngram_index = shards.census(get_lookup_keys, width=order + 1)
    ngram_costs = compute_ngram_costs(
        counts.unionByName(ngram_index.table().withColumn("model", lit(0))),
        len(languages),
        order,
    )
    return shards.map(
        predict_shard, _PREDICTIONS_SCHEMA, prices=ngram_index.lookup(ngram_costs)
    ).distinct()


def _predict_languages(
    batch: pa.RecordBatch,
    ngrams: EncodedTexts,
    costs: Iterable[np.ndarray],
    languages: list[str],
) -> dict:
    bits = np.column_stack([ngrams.sums(model_costs) for model_costs in costs])
    min_bits = bits.min(axis=1)
    has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": pc.if_else(
            has_letter, pa.array(languages).take(bits.argmin(axis=1)), UNDETERMINED
        ),
        "score": has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "bits_per_byte": pa.array(min_bits / np.diff(ngrams.offsets), mask=~has_letter),
    }
