"""Tests that the persisted inverted index matches a full scan while pruning files and blocks. All text is synthetic."""

import random

import pytest

from storelens import folders
from storelens.operators.frames import create_local_df
from storelens.plans.search import exact, inverted
from storelens.plans.search.exact_sql import TEXT_SEARCH
from storelens.sources.keyed_table import ExpiredVersionError, KeyedTable
from storelens.sources.tables import read_table
from storelens.sources.workspace import Workspace
from storelens.streaming.retrieval import sync_and_search_text
from tests.odd_rows import change
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sum_scan_metric,
    make_source_table,
    collect_sorted_tuples,
    write_tables,
)

CHUNKS_SCHEMA = "chunk_id string, chunk_to_retrieve string, source_file string, chunk_to_embed string"
QUESTIONS_SCHEMA = "question_id bigint, query_text string"


def _generate_text(rng, topic, words):
    return " ".join(
        rng.choices([f"s{topic}w{i}" for i in range(12)] + ["the", "a"] * 2, k=words)
    )


def _merge_changes(index, *changes):
    return index.merge(
        index.workspace.spark.createDataFrame(
            make_source_table("chunk_changes", changes)
        )
    )


@pytest.fixture(scope="module")
def indexed(static):
    rng = random.Random(0)
    texts = [
        (topic, _generate_text(rng, topic, 30))
        for topic in range(80)
        for _ in range(30)
    ]
    texts += [(topic, "the same notice") for topic in range(80)] * 15 + [
        (0, None),
        (0, "?"),
    ]
    ids = rng.sample(range(10_000), len(texts))
    chunks = create_local_df(
        static,
        [(str(n), text, f"{file}.pdf", text) for n, (file, text) in zip(ids, texts)],
        CHUNKS_SCHEMA,
    )
    index = inverted.InvertedIndex(Workspace.scratch(static), block_chunks=16)
    index.merge(
        chunks.selectExpr("*", "1L AS commit_version", "'insert' AS change_type")
    )
    return chunks, index


def test_score_bounds_prune_most_blocks_and_preserve_hits_and_ties(
    static, indexed, monkeypatch
):
    (chunks, index), rng = indexed, random.Random(1)
    scored_pairs = static.sparkContext.accumulator(0)
    original_token_product = inverted.token_product

    def token_product_spy(queries, items):
        scored_pairs.add(len(queries) * len(items))
        return original_token_product(queries, items)

    monkeypatch.setattr(inverted, "token_product", token_product_spy)
    texts = [
        *(_generate_text(rng, topic, 6) for topic in range(80)),
        "the",
        "Notice!",
        "unheard of",
        "it's",
        "",
        None,
    ]
    questions = create_local_df(static, enumerate(texts), QUESTIONS_SCHEMA)
    assert_same_rows(
        index.search(questions),
        collect_sorted_tuples(exact.search_by_text(questions, chunks)),
    )
    assert scored_pairs.value < 0.1 * len(texts) * chunks.count()


def test_token_lookup_prunes_partitions(static, indexed):
    _, index = indexed
    full_scan_df = index.postings().select("token")
    lookup_df = index.postings(
        create_local_df(static, [("s7w3",), ("notice",)], "token string")
    )
    assert {token for [token] in collect_sorted_tuples(lookup_df.select("token"))} == {
        "s7w3",
        "notice",
    }
    assert (
        sum_scan_metric(lookup_df, "numPartitions")
        <= 2
        < 8
        <= sum_scan_metric(full_scan_df, "numPartitions")
    )


def test_index_is_reused_until_feed_changes(spark, workspace, tmp_path):
    with pytest.raises(LookupError, match="has not been built"):
        inverted.InvertedIndex(workspace).postings(
            create_local_df(spark, [], "token string")
        )
    source = write_tables(tmp_path, chunk_changes=[change("a", 1, "insert", "ladder")])
    files = [
        inverted.refresh_inverted_index(spark, source, workspace)
        .postings()
        .inputFiles()
        for _ in range(2)
    ]
    write_tables(tmp_path, chunk_changes=[change("a", 2, "update", "gloves")])
    merged_df = inverted.refresh_inverted_index(spark, source, workspace).postings()
    assert files[0] == files[1] and collect_sorted_tuples(
        merged_df.select("token")
    ) == [("gloves",)]


def test_incremental_merge_writes_only_changed_postings_and_matches_full_rebuild(
    spark, workspace, tmp_path
):
    rng = random.Random(2)
    index = inverted.InvertedIndex(workspace)
    texts = {
        f"{topic}-{i}": _generate_text(rng, topic, 12)
        for topic in range(20)
        for i in range(6)
    }
    query_texts = [
        *(_generate_text(rng, topic, 4) for topic in range(6)),
        "ladder",
        "ladder gloves s2w1",
    ]
    inserts = [
        change(chunk_id, 2, "insert", text)
        for chunk_id, text in (texts | {"lone": "ladder", "blank": None}).items()
    ]
    questions = [
        {"question_id": i, "query_text": text} for i, text in enumerate(query_texts)
    ]
    source = write_tables(tmp_path, chunk_changes=inserts, eval_questions=questions)
    initial_hits = collect_sorted_tuples(sync_and_search_text(spark, source, workspace))

    deletes = [
        change(chunk_id, 3, "delete", "x")
        for chunk_id in ["lone", "blank", "never", *list(texts)[:6]]
    ]
    updates = [
        change("1-0", 3, "update", "gloves s2w1"),
        change("1-1", 1, "update", "late ladder"),
    ]
    source_file_updates = [
        change(f"3-{i}", 3, "update", texts[f"3-{i}"], source_file="b.pdf")
        for i in range(6)
    ]
    write_tables(
        tmp_path, chunk_changes=[*deletes, *updates, *source_file_updates, *inserts[:9]]
    )
    assert_matches_sql(
        sync_and_search_text(spark, source, workspace), source, TEXT_SEARCH
    )
    base_segment, new_segment = index.segments()
    assert [base_segment] == index.segments(0) and (
        new_segment.texts,
        new_segment.chunks,
    ) == (10, 114)

    questions = read_table(spark, source, "eval_questions")
    rebuild_workspace = Workspace.scratch(spark)
    assert_same_rows(index.search(questions, version=0), initial_hits)
    expected_df = inverted.refresh_inverted_index(
        spark, source, rebuild_workspace
    ).search_keywords(questions)
    assert_same_rows(
        index.search_keywords(questions), collect_sorted_tuples(expected_df)
    )


def test_failed_merge_preserves_versions_and_expiry_removes_compacted_segments(
    spark, workspace, monkeypatch
):
    index = inverted.InvertedIndex(workspace)
    _merge_changes(index, change("a", 1, "insert", "ladder"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_, **__: 1 / 0)
        _merge_changes(index, change("a", 2, "update", "lost"))
    assert collect_sorted_tuples(index.postings().select("token")) == [("ladder",)]
    _merge_changes(index, change("a", 3, "delete", "ladder"))
    _merge_changes(index, change("a", 4, "insert", "gloves"))
    report = index.expire(2)
    assert index.postings(version=1).isEmpty() and collect_sorted_tuples(
        index.postings().select("token")
    ) == [("gloves",)]
    stored_segments = folders.list_versions(
        spark, f"{workspace.path(index.name)}/postings"
    )
    assert (
        [segment.number for segment in stored_segments] == [2, 1]
        and report.removed_bytes
        and not report.left_over
    )
    with pytest.raises(ExpiredVersionError):
        index.postings(version=0)
