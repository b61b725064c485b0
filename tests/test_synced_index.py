"""Tests for the incremental approximate index against brute-force search. All chunks and questions are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from storelens import folders
from storelens.functions.vectors import normalize_rows
from storelens.operators import growing_cells
from storelens.operators.frames import create_local_df
from storelens.operators.growing_cells import GROWTH_FACTOR
from storelens.plans.search import indexing, synced
from storelens.sources.keyed_table import ExpiredVersionError
from storelens.streaming.retrieval import sync_and_search_index
from tests.odd_rows import change
from tests.support import (
    collect_dicts,
    make_source_table,
    collect_sorted_tuples,
    write_tables,
)

QUESTIONS_SCHEMA = "question_id bigint, query_text string"


def _generate_text(rng, topic, words):
    return " ".join(
        rng.choices([f"s{topic}w{i}" for i in range(12)] + ["the"] * 3, k=words)
    )


def _embed_texts(texts):
    buckets_per_text = (
        [hashlib.md5(word.encode()).digest()[0] for word in text.split()]
        for text in texts
    )
    return normalize_rows(
        np.array(
            [np.bincount(buckets, minlength=256) for buckets in buckets_per_text], float
        )
    )


def _merge_changes(index, live_chunks, version, changes):
    """Apply ``changes`` (chunk ID to text, or None to delete) to the index and update ``live_chunks`` in place."""
    rows = [
        change(chunk_id, version, "update" if text else "delete", text)
        for chunk_id, text in changes.items()
    ]
    index.merge(
        index.workspace.spark.createDataFrame(make_source_table("chunk_changes", rows))
    )
    live_chunks |= changes
    for chunk_id in [chunk_id for chunk_id, text in changes.items() if text is None]:
        del live_chunks[chunk_id]


def _compute_recall(index, live_chunks, questions):
    """Return recall@3, allowing ties. Assert that every hit is a live chunk with the correct cosine similarity."""
    hits = collect_dicts(
        index.search(
            create_local_df(
                index.workspace.spark, enumerate(questions), QUESTIONS_SCHEMA
            )
        )
    )
    similarities = _embed_texts(questions) @ _embed_texts(live_chunks.values()).T
    positions = {chunk_id: i for i, chunk_id in enumerate(live_chunks)}
    assert len({(hit["question_id"], hit["chunk_id"]) for hit in hits}) == 3 * len(
        questions
    )
    for hit in hits:
        assert hit["score"] == pytest.approx(
            similarities[hit["question_id"], positions[hit["chunk_id"]]]
        )
    return np.mean(
        [
            hit["score"] >= np.sort(similarities[hit["question_id"]])[-3] - 1e-9
            for hit in hits
        ]
    )


def test_recall_stays_high_and_scored_pair_fraction_drops_as_index_grows(
    spark, workspace, monkeypatch
):
    pair_count = spark.sparkContext.accumulator(0)
    original_cosine = synced.vector_cosine

    def score_and_count_pairs(queries, items):
        pair_count.add(len(queries) * len(items))
        return original_cosine(queries, items)

    monkeypatch.setattr(synced, "vector_cosine", score_and_count_pairs)
    rng = random.Random(0)
    index = synced.SyncedIvfIndex(workspace)
    live_chunks = {}
    scored_fractions = []
    for version, topics in enumerate([range(10), range(10, 200)]):
        inserts = {
            f"{topic}-{i}": _generate_text(rng, topic, 40)
            for topic in topics
            for i in range(30)
        }
        _merge_changes(
            index,
            live_chunks,
            version,
            dict.fromkeys(rng.sample(sorted(live_chunks), len(live_chunks) // 3))
            | inserts,
        )
        pair_count.value = 0
        assert (
            _compute_recall(
                index,
                live_chunks,
                [
                    _generate_text(rng, rng.randrange(topics.stop), 6)
                    for _ in range(100)
                ],
            )
            >= 0.9
        )
        scored_fractions.append(pair_count.value / (100 * len(live_chunks)))
    assert scored_fractions[1] < min(0.2, scored_fractions[0] / 2)


def test_multilevel_tree_stays_consistent_after_duplicates_updates_and_deletes(
    workspace,
):
    rng, live_chunks = random.Random(1), {}
    index = synced.SyncedIvfIndex(workspace, leaf_vectors=4, widest=9)
    initial_chunks = {
        f"{topic}-{i}": _generate_text(rng, topic, 40)
        for topic in range(8)
        for i in range(10)
    }
    _merge_changes(
        index,
        live_chunks,
        1,
        initial_chunks | {f"copy{i}": "the same notice" for i in range(60)},
    )
    old_assignments = dict(
        collect_sorted_tuples(index.read().select("chunk_id", "cell"))
    )
    inserts = {f"new{i}": _generate_text(rng, 0, 40) for i in range(90)}
    deletes = {f"{topic}-{i}": None for topic in (1, 2) for i in range(10)}
    _merge_changes(
        index,
        live_chunks,
        2,
        inserts
        | deletes
        | {
            "3-0": _generate_text(rng, 4, 40),
            "0-0": initial_chunks["0-0"],
            "late": "the same notice",
        },
    )

    new_assignments = dict(
        collect_sorted_tuples(index.read().select("chunk_id", "cell"))
    )
    cells = index.cells().toPandas()
    assert (
        new_assignments.keys() == live_chunks.keys()
        and cells.height.max() >= 1
        and cells.cell.is_unique
    )
    assert all(
        new_assignments[chunk_id] == old_assignments[chunk_id]
        for chunk_id in initial_chunks
        if chunk_id[0] in "567"
    )
    assert any(
        new_assignments[chunk_id] != old_assignments[chunk_id]
        for chunk_id in initial_chunks
        if chunk_id[0] == "0"
    )
    parent_ids = [
        *new_assignments.values(),
        *cells.parent[cells.height < cells.height.max()],
    ]
    assert dict(zip(cells.cell, cells["size"])) == {
        cell: parent_ids.count(cell) for cell in parent_ids
    }
    assert (
        cells[cells.height > 0]["size"].max() <= 9
        and (cells.height == cells.height.max()).sum() <= 9
    )
    assert (
        max(
            len(
                {
                    live_chunks[chunk_id]
                    for chunk_id in new_assignments
                    if new_assignments[chunk_id] == cell
                }
            )
            for cell in cells.cell
        )
        <= GROWTH_FACTOR * 4
    )
    assert index.read().where("embedded_in_batch = 1").count() == len(inserts) + 2
    assert (
        _compute_recall(
            index,
            live_chunks,
            [_generate_text(rng, topic, 6) for topic in (0, 3, 4, 5, 6, 7) * 8],
        )
        >= 0.9
    )


def test_cells_can_split_repeatedly_in_one_merge(spark, monkeypatch):
    monkeypatch.setattr(growing_cells, "WIDEST", 2)
    points = np.random.default_rng(0).normal(size=(40, 4)).tolist()
    new_vectors_df = create_local_df(
        spark, enumerate(points), "id int, features array<float>"
    )
    empty_tree = growing_cells.IncrementalCellTree(
        create_local_df(spark, [], growing_cells.CELLS_SCHEMA), 0, leaf_vectors=1
    )
    empty_members_df = new_vectors_df.selectExpr("*", "0L AS cell").limit(0)
    assignments_df, tree = empty_tree.absorb(
        new_vectors_df, empty_members_df.select("cell"), lambda _: empty_members_df
    )
    ids, cells = zip(*collect_sorted_tuples(assignments_df))
    assert (
        sorted(ids) == list(range(40)) and max(map(cells.count, cells)) <= GROWTH_FACTOR
    )
    assert dict(collect_sorted_tuples(tree.cells.select("cell", "size"))) == {
        cell: cells.count(cell) for cell in cells
    }


def test_streamed_feed_is_fully_searchable_after_many_cell_splits(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(growing_cells, "WIDEST", 2)
    rng = random.Random(2)
    texts = [_generate_text(rng, i % 40, 40) for i in range(800)]
    changes = [change(f"c{i}", 1, "insert", text) for i, text in enumerate(texts)]
    questions = [{"question_id": i, "query_text": texts[i]} for i in range(40)]
    hits = collect_dicts(
        sync_and_search_index(
            spark,
            write_tables(tmp_path, chunk_changes=changes, eval_questions=questions),
        )
    )
    similarities = _embed_texts(texts[:40]) @ _embed_texts(texts).T
    assert len({(hit["question_id"], hit["chunk_id"]) for hit in hits}) == 3 * len(
        questions
    )
    assert (
        np.mean(
            [
                hit["score"] >= np.sort(similarities[hit["question_id"]])[-3] - 1e-9
                for hit in hits
            ]
        )
        >= 0.9
    )


def test_index_is_searchable_after_failed_merge_and_accepts_inserts_once_emptied(
    spark, workspace, monkeypatch
):
    index = synced.SyncedIvfIndex(workspace)
    question_df = create_local_df(spark, [(1, "ladder")], QUESTIONS_SCHEMA)
    assert index.search(question_df).isEmpty()
    _merge_changes(index, {}, 1, {"a": "a ladder"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "touch", lambda *_: 1 / 0)
        _merge_changes(index, {}, 2, {"a": None})
    assert collect_sorted_tuples(index.search(question_df).select("chunk_id")) == [
        ("a",)
    ]
    _merge_changes(index, {}, 2, {"a": None})
    assert index.cells().isEmpty()
    _merge_changes(index, {}, 3, {"b": "gloves"})
    assert collect_sorted_tuples(index.search(question_df).select("chunk_id")) == [
        ("b",)
    ]


def test_version_expiry_preserves_tombstones_and_is_idempotent(
    spark, workspace, tmp_path
):
    monthly_changes = [
        change("a", 40, "delete", "x"),
        change("b", 70, "insert", "y"),
        change("c", 100, "insert", "z"),
    ]
    late_insert = change(
        "a",
        1,
        "insert",
        "x",
        committed_at=change("a", 130, "insert", "x")["committed_at"],
    )
    source = write_tables(tmp_path, chunk_changes=[*monthly_changes, late_insert])
    retained_rows = collect_sorted_tuples(
        indexing.expire_index_versions(spark, source, workspace)
    )
    assert [(month.month, chunk_id) for month, chunk_id, *_ in retained_rows] == [
        (4, "b"),
        (4, "c"),
        (5, "b"),
        (5, "c"),
    ]
    assert (
        collect_sorted_tuples(indexing.expire_index_versions(spark, source, workspace))
        == retained_rows
    )
    with pytest.raises(ExpiredVersionError):
        synced.SyncedIndex(workspace, indexing.MONTHLY_INDEX).read(version=1)
