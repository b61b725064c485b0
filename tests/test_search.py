"""Tests for indexes, approximate search, clustering, learned embeddings and request matching against brute force."""

import math
import re
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from storelens.operators.cell_tree import compute_tree_shape
from storelens.operators.frames import create_local_df
from storelens.operators.quality import KeyConstraintError
from storelens.plans.documents.chunking import store_chunks
from storelens.plans.search import (
    approximate,
    embeddings,
    exact,
    exact_sql,
    feed,
    indexing,
    indexing_sql,
    replay,
)
from storelens.plans.search.feed_sql import LIVE_CHUNKS
from storelens.plans.search.synced import SyncedIndex
from storelens.sources.tables import read_table
from storelens.streaming.retrieval import sync_and_search_index
from tests.odd_rows import change, make_numbered_words, make_trace, vector
from tests.support import (
    run_duckdb_query,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

QUESTIONS_SCHEMA = "question_id bigint, query_text string"


def _load_live_chunks(source):
    return run_duckdb_query(source, f"FROM {LIVE_CHUNKS}").to_pylist()


def _get_unit_vectors(rows, key, column):
    valid_rows = (
        r
        for r in rows
        if r[column]
        and len(r[column]) == 64
        and None not in r[column]
        and any(r[column])
    )
    return {
        row[key]: np.array(row[column]) / np.linalg.norm(row[column])
        for row in valid_rows
    }


def _make_chunks_df(spark, **texts):
    schema = "chunk_id string, chunk_to_retrieve string, chunk_to_embed string, source_file string"
    return create_local_df(
        spark,
        [(chunk_id, text, text, "a.pdf") for chunk_id, text in texts.items()],
        schema,
    )


def test_score_ties_are_broken_by_chunk_id_byte_order(spark, odd):
    hits_df = exact.vector_search_exact(spark, odd).where("question_id = 2")
    assert collect_sorted_tuples(hits_df.select("hit_rank", "chunk_id")) == [
        (1, "Z-copy"),
        (2, "y-copy"),
        (3, "z-copy"),
    ]


def test_formats_hits_as_assistant_context(spark, odd):
    texts = {
        row["question_id"]: row["context_text"]
        for row in collect_dicts(exact.format_search_hits(spark, odd))
    }
    first, second, _ = texts[2].split("\n\n")
    assert first == "Result 1 | Source: b.pdf | Score: 1.0000\nNOTICE..."
    assert second == "Result 2 | Source:  | Score: 1.0000\n..."
    assert texts[4] == "No matching document chunks were found."


def test_build_index_reuses_only_completed_index(spark, workspace):
    workspace.replace(indexing.VECTOR_INDEX, spark.range(1), "left by a stopped build")
    indexing.build_index(
        workspace, _make_chunks_df(spark, a="Refund, in DAYS", b="ladder")
    )
    index_df = indexing.build_index(workspace, _make_chunks_df(spark, c="other"))
    hits_df = indexing.search_index(
        create_local_df(spark, [(1, "days in refund"), (2, "?")], QUESTIONS_SCHEMA),
        index_df,
        k=1,
    )
    assert collect_sorted_tuples(
        hits_df.select("question_id", "chunk_id", "score")
    ) == [(1, "a", pytest.approx(1))]
    assert (
        indexing.build_index(
            workspace, _make_chunks_df(spark, c="other"), rebuild=True
        ).count()
        == 1
    )


def test_build_index_rejects_duplicate_keys(spark, workspace):
    with pytest.raises(KeyConstraintError):
        indexing.build_index(
            workspace,
            _make_chunks_df(spark, a="x").union(_make_chunks_df(spark, a="y")),
        )
    assert not workspace.exists(indexing.VECTOR_INDEX)


def test_index_merge_is_idempotent_and_atomic(spark, odd, workspace):
    index = SyncedIndex(workspace)
    changes_df = read_table(spark, odd, "chunk_changes")
    index.merge(changes_df)
    rows_before = collect_sorted_tuples(index.read())
    index.merge(changes_df)
    failing_df = changes_df.selectExpr(
        "* EXCEPT (commit_version, source_file)",
        "commit_version + 1000 AS commit_version",
        "if(chunk_id = 'back', raise_error('lost executor'), source_file) AS source_file",
    )
    with pytest.raises(Exception, match="lost executor"):
        index.merge(failing_df)
    assert collect_sorted_tuples(index.read()) == rows_before


def test_index_syncs_with_replaced_chunk_table_and_embeds_only_changed_rows(
    spark, workspace
):
    index = SyncedIndex(workspace)
    store_chunks(workspace, _make_chunks_df(spark, same="a", edited="b", removed="c"))
    first_batch = index.follow()
    store_chunks(workspace, _make_chunks_df(spark, same="a", edited="B!", added="d"))
    second_batch = index.follow()
    assert collect_sorted_tuples(
        index.read().select("chunk_id", "chunk_to_embed", "embedded_in_batch")
    ) == [
        ("added", "d", second_batch),
        ("edited", "B!", second_batch),
        ("same", "a", first_batch),
    ]
    workspace.replace("unchecked", _make_chunks_df(spark, a="x"), "no verified key")
    with pytest.raises(ValueError, match="not ready"):
        index.follow("unchecked")


def test_merge_chunk_changes_is_idempotent(spark, tiny, workspace):
    first_result = collect_sorted_tuples(
        indexing.merge_chunk_changes(spark, tiny, workspace)
    )
    assert {row[-1] for row in first_result} == {True, False}
    assert (
        collect_sorted_tuples(indexing.merge_chunk_changes(spark, tiny, workspace))
        == first_result
    )


def test_synced_index_scores_are_close_to_exact_search(spark, any_source):
    hits = collect_dicts(sync_and_search_index(spark, any_source))
    exact_hits = run_duckdb_query(
        any_source, indexing_sql.QUERY_VECTOR_INDEX
    ).to_pylist()
    rank_key = itemgetter("question_id", "hit_rank")
    assert sorted(map(rank_key, hits)) == sorted(map(rank_key, exact_hits))
    assert len({(hit["question_id"], hit["chunk_id"]) for hit in hits}) == len(hits)
    kth_scores = {
        row["question_id"]: row["score"]
        for row in sorted(exact_hits, key=lambda row: row["hit_rank"])
    }
    assert sum(
        hit["score"] >= 0.9 * kth_scores[hit["question_id"]] for hit in hits
    ) >= 0.97 * len(hits)


def test_synced_index_finds_best_chunk_without_high_weight_terms(spark, tmp_path):
    words = "ladder safety gloves helmet boots rope".split()
    texts = [
        " ".join(words),
        *(f"{word} {word} other{i}" for word in words for i in range(40)),
    ]
    changes = [change(f"c{999 - i}", 1, "insert", text) for i, text in enumerate(texts)]
    source = write_tables(
        tmp_path,
        chunk_changes=changes,
        eval_questions=[{"question_id": 1, "query_text": texts[0]}],
    )
    assert collect_sorted_tuples(
        sync_and_search_index(spark, source, k=1).select("chunk_id", "score")
    ) == [("c999", pytest.approx(1))]


def test_synced_index_search_reflects_inserts_and_deletes(spark, workspace, tmp_path):
    def sync_and_get_top_ids(*changes):
        source = write_tables(tmp_path, chunk_changes=changes)
        return [
            row.chunk_id
            for row in sync_and_search_index(spark, source, workspace, k=1).collect()
        ]

    write_tables(
        tmp_path, eval_questions=[{"question_id": 1, "query_text": "ladder safety"}]
    )
    assert sync_and_get_top_ids(
        change("a", 1, "insert", "refunds"), change("b", 1, "insert", "a tall ladder")
    ) == ["b"]
    assert sync_and_get_top_ids(
        change("c", 2, "insert", "Ladder safety"), change("b", 2, "update", "gloves")
    ) == ["c"]
    assert sync_and_get_top_ids(change("c", 3, "delete", "Ladder safety")) == ["a"]


def test_synced_index_treats_equal_cosine_scores_as_ties(spark, tmp_path):
    texts = ["a b c d e f g h i", "a a a", "b b c d d"]
    changes = [change(f"c{i}", 1, "insert", text) for i, text in enumerate(texts)]
    source = write_tables(
        tmp_path,
        chunk_changes=changes,
        eval_questions=[{"question_id": 1, "query_text": "a b c"}],
    )
    hits = collect_sorted_tuples(
        sync_and_search_index(spark, source).select("hit_rank", "chunk_id", "score")
    )
    assert hits == [
        (i + 1, f"c{i}", pytest.approx(3**-0.5, abs=1e-12)) for i in range(3)
    ]


def _assert_near_exact(spark, source, workspace=None):
    hits = collect_dicts(approximate.vector_search_approx(spark, source, workspace))
    exact_hits = run_duckdb_query(source, exact_sql.VECTOR_SEARCH_EXACT).to_pylist()
    rank_key = itemgetter("question_id", "hit_rank")
    assert sorted(map(rank_key, hits)) == sorted(map(rank_key, exact_hits))
    assert len({(hit["question_id"], hit["chunk_id"]) for hit in hits}) == len(hits)
    chunk_vectors = _get_unit_vectors(
        _load_live_chunks(source), "chunk_id", "embedding"
    )
    query_vectors = _get_unit_vectors(
        run_duckdb_query(source, "FROM eval_questions").to_pylist(),
        "question_id",
        "query_vector",
    )
    for hit in hits:
        assert math.isclose(
            hit["score"],
            chunk_vectors[hit["chunk_id"]] @ query_vectors[hit["question_id"]],
            abs_tol=1e-9,
        )
    kth_scores = {
        row["question_id"]: row["score"]
        for row in sorted(exact_hits, key=lambda row: row["hit_rank"])
    }
    assert sum(
        hit["score"] >= kth_scores[hit["question_id"]] - 1e-6 for hit in hits
    ) >= 0.9 * len(hits)


def test_approximate_search_has_high_recall(spark, any_source):
    _assert_near_exact(spark, any_source)


def test_approximate_search_probes_more_cells_for_unclustered_vectors(spark, tmp_path):
    random_vectors = np.random.default_rng(3).normal(size=(3100, 64)).tolist()
    chunks = [
        change(f"c{i}", 1, "insert", "x", embedding=values)
        for i, values in enumerate(random_vectors[100:])
    ]
    questions = [
        {"question_id": i, "query_vector": values}
        for i, values in enumerate(random_vectors[:100])
    ]
    _assert_near_exact(
        spark, write_tables(tmp_path, chunk_changes=chunks, eval_questions=questions)
    )


def test_multilevel_cell_tree_fitted_in_partitions_has_high_recall(
    spark, sample, workspace
):
    chunks_df = feed.get_live_chunks(
        read_table(spark, sample, "chunk_changes"), "embedding", *exact.DISPLAY_COLUMNS
    )
    approximate.build_ivf_index(workspace, chunks_df, widest=8, part_rows=40)
    assert workspace.properties(approximate.CELL_INDEX)[approximate.LEVELS] == "2"
    _assert_near_exact(spark, sample, workspace)


@pytest.mark.parametrize("vectors", [10**6, 10**9, 10**12])
def test_cell_size_is_bounded_for_any_vector_count(vectors):
    levels, fanout = compute_tree_shape(vectors)
    assert fanout <= 256 and vectors / fanout**levels <= 256


def test_ivf_index_is_built_once_and_search_prunes_cells(
    spark, sample, empty, workspace
):
    recall = (
        approximate.approximate_search_recall(spark, sample, workspace)
        .toPandas()
        .recall
    )
    assert recall.mean() >= 0.95
    num_probes = int(workspace.properties(approximate.CELL_INDEX)[approximate.PROBES])
    assert num_probes < workspace.read(approximate.INDEX_CENTRES).count() / 2
    assert "In(cell, [" in get_physical_plan(
        approximate.vector_search_approx(spark, sample, workspace)
    )
    approximate.vector_search_approx(spark, empty, workspace)
    assert not workspace.read(approximate.CELL_INDEX).isEmpty()


def _assert_cells_converged(spark, source, workspace):
    rows = collect_dicts(approximate.cluster_index_vectors(spark, source, workspace))
    vectors = _get_unit_vectors(_load_live_chunks(source), "chunk_id", "embedding")
    assert sorted(row["chunk_id"] for row in rows) == sorted(vectors)
    if not rows:
        return
    points = np.array([vectors[row["chunk_id"]] for row in rows])
    cells = np.array([row["cell"] for row in rows])
    num_distinct = len(np.unique(points.round(9), axis=0))
    assert set(cells) == set(range(min(16, num_distinct)))
    assert (
        len(np.unique(np.column_stack([points.round(9), cells]), axis=0))
        == num_distinct
    )
    centroids = np.array(
        [points[cells == cell].mean(axis=0) for cell in range(cells.max() + 1)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row["centre_distance"] for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), cells], abs=1e-9
    )
    assert (distances.argmin(axis=1) == cells).mean() >= 0.95
    stored_centroids_df = workspace.read(approximate.CELL_CENTRES).orderBy("cell")
    assert np.allclose([row.centre for row in stored_centroids_df.collect()], centroids)
    assert (
        int(workspace.properties(approximate.CELL_CENTRES)[approximate.ITERATIONS]) >= 2
    )


def test_clustering_converges(spark, any_source, workspace):
    _assert_cells_converged(spark, any_source, workspace)


def test_clustering_leaves_no_empty_cells_with_mostly_duplicate_vectors(
    spark, tmp_path, workspace
):
    duplicate_chunks = [
        change(f"copy{i}", 1, "insert", "x", embedding=vector(1)) for i in range(4000)
    ]
    unique_chunks = [
        change(f"rare{i}", 1, "insert", "x", embedding=vector(*[0] * i, 1))
        for i in range(1, 16)
    ]
    _assert_cells_converged(
        spark,
        write_tables(tmp_path, chunk_changes=duplicate_chunks + unique_chunks),
        workspace,
    )


def test_learned_embeddings_are_closer_for_adjacent_chunks_than_across_files(
    spark, sample, workspace
):
    learned_vectors = dict(
        embeddings.learn_chunk_embeddings(spark, sample, workspace).collect()
    )
    chunks_with_position = (
        chunk
        for chunk in _load_live_chunks(sample)
        if chunk["source_file"] and chunk["chunk_position"] is not None
    )
    chunks = [
        chunk for chunk in chunks_with_position if chunk["chunk_id"] in learned_vectors
    ]
    matrix = np.array([learned_vectors[chunk["chunk_id"]] for chunk in chunks])
    files, positions = (
        np.array([chunk[column] for chunk in chunks])
        for column in ("source_file", "chunk_position")
    )
    similarities = matrix @ matrix.T
    same_file = files[:, None] == files
    adjacent_scores = similarities[same_file & (positions[:, None] == positions + 1)]
    cross_file_scores = np.sort(similarities[~same_file])
    assert (
        np.searchsorted(cross_file_scores, adjacent_scores).mean()
        / len(cross_file_scores)
        >= 0.85
    )

    question_df = create_local_df(
        spark, [(1, chunks[0]["chunk_to_retrieve"].upper())], QUESTIONS_SCHEMA
    )
    query_vector = question_df.select(
        embeddings.EmbeddingModel.load(workspace).embed("query_text")
    ).first()[0]
    assert query_vector == matrix[0].tolist()


def test_every_chunk_with_tokens_gets_a_unit_vector(spark, any_source):
    learned_vectors = {
        row["chunk_id"]: row["vector"]
        for row in collect_dicts(embeddings.learn_chunk_embeddings(spark, any_source))
    }
    chunks_with_tokens = (
        chunk
        for chunk in _load_live_chunks(any_source)
        if re.search(r"[^\W_]", chunk["chunk_to_retrieve"] or "")
    )
    assert learned_vectors.keys() == {chunk["chunk_id"] for chunk in chunks_with_tokens}
    for values in learned_vectors.values():
        assert len(values) == 32 and math.isclose(
            np.linalg.norm(values), 1, abs_tol=1e-6
        )


def test_embeddings_stay_distinct_with_large_vocabulary(spark):
    texts_df = spark.range(40_000).selectExpr("concat('a', id, ' b', id) AS text")
    vectors_df = texts_df.select(
        embeddings.EmbeddingModel.train(texts_df, "text").embed("text")
    )
    assert vectors_df.distinct().count() == 40_000


def test_learned_embedding_search_is_exact_and_agrees_with_external_model(
    spark, any_source, workspace
):
    hits = collect_dicts(
        embeddings.search_learned_embeddings(spark, any_source, workspace)
    )
    live_chunks = _load_live_chunks(any_source)
    questions = run_duckdb_query(any_source, "FROM eval_questions").to_pylist()

    def get_token_set(text):
        return set(re.findall(r"[^\W_]+", (text or "").lower()))

    vocabulary = set().union(
        *(get_token_set(chunk["chunk_to_embed"]) for chunk in live_chunks)
    )
    answerable_ids = {
        question["question_id"]
        for question in questions
        if get_token_set(question["query_text"]) & vocabulary
    }
    assert {hit["question_id"] for hit in hits} == answerable_ids
    stored_vectors = np.array(
        [
            row.chunk_vector
            for row in workspace.read(embeddings.SEARCH_VECTORS).collect()
        ]
    )
    for hit in hits:
        assert hit["score"] == pytest.approx(
            np.dot(hit["question_vector"], hit["chunk_vector"]), abs=1e-6
        )
        assert hit["score"] == pytest.approx(
            np.sort(stored_vectors @ hit["question_vector"])[-hit["hit_rank"]], abs=1e-6
        )
    if len(live_chunks) >= 300:
        chunk_vectors = _get_unit_vectors(live_chunks, "chunk_id", "embedding")
        query_vectors = _get_unit_vectors(questions, "question_id", "query_vector")
        covered_ids = {
            key
            for key, values in query_vectors.items()
            if (np.array(list(chunk_vectors.values())) @ values).max() >= 0.7
        }
        pairs = [(hit["question_id"], hit["chunk_id"]) for hit in hits]
        assert (
            np.mean(
                [
                    query_vectors[q] @ chunk_vectors[c] >= 0.3
                    for q, c in pairs
                    if q in covered_ids and c in chunk_vectors
                ]
            )
            >= 0.85
        )


def _assert_match_quality(spark, source, quality, least_share=1, **audit_kwargs):
    def count_tokens(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    term_freqs = {
        chunk["chunk_id"]: count_tokens(chunk["chunk_to_embed"])
        for chunk in _load_live_chunks(source)
    }
    doc_freqs = Counter(token for counts in term_freqs.values() for token in counts)

    def compute_normalized_tfidf(counts):
        weights = {
            token: n * math.log(len(term_freqs) / doc_freqs[token])
            for token, n in counts.items()
            if token in doc_freqs
        }
        return {
            token: weight / math.hypot(*weights.values())
            for token, weight in weights.items()
            if weight
        }

    weights_by_chunk = {
        chunk_key: compute_normalized_tfidf(counts)
        for chunk_key, counts in term_freqs.items()
    }
    requests = dict(
        collect_sorted_tuples(
            run_duckdb_query(source, "SELECT trace_id, request_text FROM agent_traces")
        )
    )
    matches = collect_sorted_tuples(
        replay.replay_logged_questions(spark, source, quality, **audit_kwargs)
    )
    meets_quality = []
    assert sorted(row[0] for row in matches) == sorted(requests)
    for trace_id, chunk_id, score in matches:
        query_weights = compute_normalized_tfidf(count_tokens(requests[trace_id]))
        scores = {
            chunk_key: sum(
                w * chunk_weights.get(token, 0) for token, w in query_weights.items()
            )
            for chunk_key, chunk_weights in weights_by_chunk.items()
        }
        if best_score := max(scores.values(), default=0):
            assert score == pytest.approx(scores[chunk_id])
            meets_quality.append(score >= quality * best_score - 1e-9)
        else:
            assert (chunk_id, score) == (None, None)
    assert sum(meets_quality) >= least_share * len(meets_quality)


def test_every_request_matches_a_near_optimal_chunk(spark, any_source):
    _assert_match_quality(spark, any_source, 0.9, share=1, audited=1000)


def test_matching_long_requests_meets_quality_target_and_scales_linearly(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(6)
    pair_counts = []
    original_gathered = replay._gathered

    def gather_and_count_pairs(*args):
        pair_counts[-1] = original_gathered(*args).count()
        return original_gathered(*args)

    monkeypatch.setattr(replay, "_gathered", gather_and_count_pairs)
    for size in (1500, 3000):
        texts = [
            " ".join(f"t{rank}" for rank in rng.zipf(1.2, 30) % 50_000)
            for _ in range(size)
        ]
        chunks = [change(f"c{i}", 1, "insert", text) for i, text in enumerate(texts)]
        traces = [
            make_trace(i, 0, request_text=" ".join(rng.choice(texts, 12)))
            for i in range(size // 50)
        ]
        pair_counts.append(0)
        source = write_tables(
            tmp_path / str(size), chunk_changes=chunks, agent_traces=traces
        )
        _assert_match_quality(spark, source, 0.9, least_share=0.9, audited=10)
    assert pair_counts[1] < 2.5 * pair_counts[0]


def test_exact_matching_handles_skewed_tokens_without_broadcast(
    spark, tmp_path, no_broadcast
):
    rng = np.random.default_rng(4)

    def generate_text(word_limit):
        return " ".join(
            f"t{rank}" for rank in rng.zipf(1.4, rng.integers(1, word_limit)) % 40
        )

    chunks = [
        change(
            f"c{i}",
            1,
            "insert",
            "everywhere " + (generate_text(30) if i % 3 else "t1 t2"),
        )
        for i in range(600)
    ]
    traces = [
        make_trace(i, 0, request_text=generate_text(8) if i % 3 else "everywhere")
        for i in range(300)
    ]
    chunks.append(change("long", 1, "insert", f"everywhere {make_numbered_words(300)}"))
    traces.append(make_trace(300, 0, request_text=f"t1 {make_numbered_words(200)}"))
    _assert_match_quality(
        spark,
        write_tables(tmp_path, chunk_changes=chunks, agent_traces=traces),
        1,
        share=1,
    )
