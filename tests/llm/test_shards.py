"""Tests that two-stage aggregation of key counts gives the same results as direct aggregation. All texts are synthetic."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from storelens.llm import shards
from storelens.llm.lm_scoring import score_documents
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples


def test_hot_key_is_preaggregated_per_shard_group_without_int32_overflow(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "FAN_IN", 4)
    sharded_corpus = shards.ShardedCorpus(
        documents(spark, [""] * 400), shard_bytes=1280
    )

    def count_keys(shard):
        keys, counts = np.unique(
            shard.rows["doc_id"].to_numpy() % 50 + 1, return_counts=True
        )
        return np.append(keys, 0), np.append(counts, 2**31)

    def lookup_totals(shard):
        keys = count_keys(shard)[0]
        return {"key": keys, "total": shard.reply("totals", keys, np.int64)}

    key_counts = sharded_corpus.census(count_keys, width=5)
    expected = Counter(doc_id % 50 + 1 for doc_id in range(400)) + Counter(
        {0: 20 * 2**31}
    )
    assert_same_rows(key_counts.table(), expected.items())
    assert_same_rows(
        sharded_corpus.map(
            lookup_totals, "key bigint, total bigint", totals=key_counts.totals()
        ).distinct(),
        expected.items(),
    )
    assert (
        sharded_corpus.count == 20
        and key_counts._relays.reports.filter("part = 0").count() == 5
    )


def test_scores_with_two_stage_aggregation_match_direct_aggregation(spark, monkeypatch):
    docs_df = documents(
        spark,
        [None, "", *(f"the {generate_text(seed % 40, 20)}" for seed in range(60))],
    )
    expected = collect_sorted_tuples(
        score_documents(docs_df, col("doc_id") % 5 == 0, shard_bytes=1000)
    )
    monkeypatch.setattr(shards, "FAN_IN", 4)
    assert_same_rows(
        score_documents(docs_df, col("doc_id") % 5 == 0, shard_bytes=1000), expected
    )
