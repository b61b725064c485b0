"""Tests that peak memory stays close to the batch's own size when embedding and scoring a large batch."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from storelens.functions import vectors
from storelens.operators import matching

ROWS = 10_000
VECTOR_BYTES = ROWS * vectors.EMBEDDING_DIM * 4


def _run_with_peak_memory(func):
    func()
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_batch_embedding_uses_bounded_memory_and_matches_single_row_results():
    token_lists = pa.array(
        [
            [f"w{row % 97 * position}" for position in range(row % 9)]
            for row in range(ROWS)
        ]
    )
    embeddings, peak_bytes = _run_with_peak_memory(
        lambda: vectors._embed_token_lists(token_lists)
    )
    assert len(embeddings) == ROWS and peak_bytes < 2 * VECTOR_BYTES
    for row in (0, 1, 1023, 1024, 1026, ROWS - 1):
        assert (
            embeddings[row].as_py()
            == vectors._embed_token_lists(token_lists.slice(row, 1))[0].as_py()
        )


@pytest.mark.parametrize(("asking", "k"), [(200, 3), (2, 1500)])
def test_batch_scoring_uses_bounded_memory_and_breaks_ties_by_lowest_id(asking, k):
    rng = np.random.default_rng(0)
    distinct_vectors = rng.random((2_000, vectors.EMBEDDING_DIM), np.float32)
    item_vectors = distinct_vectors[rng.integers(len(distinct_vectors), size=ROWS)]
    ids = rng.permutation(ROWS)
    queries = pa.table(
        {
            "query": np.arange(asking),
            "features": vectors.to_list_array(distinct_vectors[:asking]),
        }
    )
    items = pa.table(
        {
            "item": ids,
            "features": vectors.to_list_array(item_vectors[ids]),
            "block": np.zeros(ROWS, np.int64),
        }
    )
    hits, peak_bytes = _run_with_peak_memory(
        lambda: matching._best(queries, items, matching.vector_cosine, k)
    )
    assert peak_bytes < 2 * VECTOR_BYTES
    similarities = (
        vectors.normalize_rows(distinct_vectors[:asking].astype(float))
        @ vectors.normalize_rows(item_vectors.astype(float)).T
    )
    expected = np.argsort(
        -np.rint(similarities * 10**matching.TIE_DECIMALS), axis=1, kind="stable"
    )[:, :k]
    assert hits["item"].to_pylist() == expected.ravel().tolist()
    assert np.allclose(
        hits["score"].to_numpy(),
        np.take_along_axis(similarities, expected, axis=1).ravel(),
    )
