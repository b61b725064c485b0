"""Tests that vectors replicated per probed cell are not broadcast through the driver. All vectors are synthetic."""

import re

import numpy as np
import pytest

from storelens.functions.vectors import normalize_rows
from storelens.operators import matching
from storelens.operators.cell_tree import ROOT_CELL_ID, find_nearest_leaves
from storelens.operators.frames import create_local_df
from tests.support import get_physical_plan, collect_sorted_tuples

QUERIES, ITEMS = np.split(np.random.default_rng(0).normal(size=(30, 8)), [6])


def _get_broadcast_columns(df):
    return " ".join(re.findall(r"BroadcastExchange\nInput .*", get_physical_plan(df)))


def _make_queries_df(spark):
    return create_local_df(
        spark, enumerate(QUERIES.tolist()), "query int, features array<double>"
    )


def _compute_expected_neighbors(k):
    top_k_indices = np.argsort(
        -normalize_rows(QUERIES) @ normalize_rows(ITEMS).T, axis=1
    )[:, :k]
    return sorted(
        (query, item)
        for query, items in enumerate(top_k_indices.tolist())
        for item in items
    )


@pytest.mark.parametrize("many_blocks", [False, True])
def test_partitioned_matching_does_not_broadcast_features(
    spark, monkeypatch, many_blocks
):
    if many_blocks:
        monkeypatch.setattr(matching, "_BROADCAST_BLOCKS", 0)
    probes_df = _make_queries_df(spark).selectExpr(
        "*", "explode(sequence(0L, 2L)) AS block"
    )
    items_df = create_local_df(
        spark, enumerate(ITEMS.tolist()), "item int, features array<double>"
    )
    items_df = items_df.selectExpr("*", "item % 3 AS block")
    hits_df = matching.top_k_matches(
        probes_df, items_df, matching.vector_cosine, 2, part_values=64
    )
    assert "features" not in _get_broadcast_columns(hits_df)
    assert sorted(
        collect_sorted_tuples(hits_df.select("query", "item"))
    ) == _compute_expected_neighbors(2)


def test_tree_traversal_does_not_broadcast_features(spark):
    top_level_cells = [
        (0, 100 + i, ROOT_CELL_ID, centroid)
        for i, centroid in enumerate(ITEMS[:3].tolist())
    ]
    leaf_cells = [
        (1, i, 100 + i % 3, centroid) for i, centroid in enumerate(ITEMS.tolist())
    ]
    tree_df = create_local_df(
        spark,
        top_level_cells + leaf_cells,
        "level int, cell bigint, parent bigint, centre array<double>",
    )
    probes_df = find_nearest_leaves(_make_queries_df(spark), tree_df, levels=2, width=3)
    assert "features" not in _get_broadcast_columns(probes_df)
    assert sorted(
        collect_sorted_tuples(probes_df.select("query", "block"))
    ) == _compute_expected_neighbors(3)
