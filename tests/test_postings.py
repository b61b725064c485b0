"""Tests for building the inverted index postings. All chunks are synthetic."""

import math
from collections import Counter

from pyspark.sql.functions import arrow_udf

from storelens.plans.search import inverted
from tests.odd_rows import change
from tests.support import assert_same_rows, collect_dicts, make_source_table

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_tokenizes_each_text_once_and_handles_blocks_spanning_arrow_batches(
    spark, workspace, monkeypatch
):
    tokenized_count = spark.sparkContext.accumulator(0)
    original_tokens = inverted.tokens

    def count_texts(texts):
        tokenized_count.add(len(texts))
        return texts

    monkeypatch.setattr(
        inverted,
        "tokens",
        lambda text: original_tokens(arrow_udf(count_texts, "string")(text)),
    )
    texts = [""] * 7 + [f"the ladder w{i % 5} " + "the " * (i % 3) for i in range(40)]
    rows = [change(f"c{i:02d}", 1, "insert", text) for i, text in enumerate(texts)]
    index = inverted.InvertedIndex(workspace, block_chunks=8)
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "3")
    try:
        index.merge(spark.createDataFrame(make_source_table("chunk_changes", rows)))
    finally:
        spark.conf.unset(ARROW_BATCH_SIZE_KEY)

    term_freqs = {f"c{i:02d}": Counter(text.split()) for i, text in enumerate(texts)}
    expected = [
        (token, chunk_id, tf[token] / math.hypot(*tf.values()))
        for chunk_id, tf in term_freqs.items()
        for token in tf
    ]
    assert_same_rows(index.postings().selectExpr("token", "inline(entries)"), expected)
    postings = collect_dicts(index.postings())
    assert len({(row["token"], row["block"]) for row in postings}) == len(postings)
    for row in postings:
        assert (row["holders"], row["top"]) == (
            len(row["entries"]),
            max(entry["weight"] for entry in row["entries"]),
        )
    assert tokenized_count.value == len(texts)
