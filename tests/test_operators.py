"""Tests that compare the shared operators with simple single-task equivalents on heavily skewed data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from storelens.operators.classification import TokenFeatureClassifier, area_under_roc
from storelens.operators.frames import create_local_df
from storelens.operators.joins import balanced_join, filter_by_key_buckets
from storelens.operators.matching import token_cosine, top_k_matches, vector_cosine
from storelens.operators.quality import KeyConstraintError, require_primary_key
from storelens.operators.running import (
    SLICE_COL,
    assign_range_slices,
    with_row_index,
    with_running_max,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 8_000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_matches_standard_join(spark, skewed, no_broadcast, how):
    names = spark.range(4_000).selectExpr("int(id div 2) AS key", "id AS name")
    assert collect_sorted_tuples(
        balanced_join(skewed, names, ["key"], how)
    ) == collect_sorted_tuples(skewed.join(names, "key", how))


def test_balanced_join_does_not_replicate_skewed_side_when_other_side_is_unique(
    spark, skewed, no_broadcast
):
    unique_keys = spark.range(0, 100, numPartitions=1).toDF("key")
    joined_df = balanced_join(skewed, unique_keys, ["key"], many_to_many=True)
    assert "_left_lane" in get_physical_plan(
        joined_df
    ) and "_right_lane" not in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(unique_keys, "key")
    )


def test_balanced_join_can_salt_both_sides(spark, no_broadcast):
    left, right = (
        spark.range(0, 400, numPartitions=8).selectExpr(
            f"id AS {name}", "if(id % 2 = 0, 0, id) AS key"
        )
        for name in "ab"
    )
    joined_df = balanced_join(left, right, ["key"], many_to_many=True)
    assert "_right_lane" in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left.join(right, "key")
    )


def test_balanced_join_distributes_duplicate_rows_across_partitions(
    spark, skewed, no_broadcast
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = balanced_join(
            skewed.drop("id"), spark.range(8_000).toDF("key"), ["key"], "left"
        )
        partition_sizes = (
            joined_df.select(spark_partition_id().alias("task"))
            .toPandas()
            .value_counts()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert partition_sizes.sum() == 8_000 and partition_sizes.max() < 8_000 / 3


def test_key_bucket_filter_adds_no_extra_rows_for_outlier_key(spark):
    keys = [3, *range(9_900, 10_000)]
    keys_df = create_local_df(spark, [(key,) for key in [None, *keys]], "id bigint")
    assert collect_sorted_tuples(
        filter_by_key_buckets(spark.range(20_000), keys_df, "id")
    ) == [(key,) for key in keys]
    assert filter_by_key_buckets(
        spark.range(20_000), keys_df.where("id IS NULL"), "id"
    ).isEmpty()


def test_row_index_and_running_max_match_window_functions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3_000).selectExpr(
        "id", "least(id % 7, 2) AS key", "nullif(hash(id) % 500, 0) AS value"
    )
    over_clause = "OVER (PARTITION BY key ORDER BY id)"
    sliced_df = assign_range_slices(df, ["key", "id"])
    assert (
        sliced_df.groupBy(SLICE_COL).count().agg(F.max("count")).first()[0] < 3_000 / 4
    )
    assert collect_sorted_tuples(
        with_row_index(sliced_df, "n", ["key"], ["id"])
    ) == collect_sorted_tuples(df.selectExpr("*", f"row_number() {over_clause} - 1"))
    assert collect_sorted_tuples(
        with_running_max(sliced_df, "m", "value", ["key"], ["id"])
    ) == collect_sorted_tuples(df.selectExpr("*", f"max(value) {over_clause}"))


def test_row_index_output_is_sorted_with_one_partition_per_slice(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3_000).selectExpr("least(id % 7, 2) AS key", "id")
    indexed_df = with_row_index(
        assign_range_slices(df, ["key", "id"]), "n", ["key"], ["id"]
    )
    rows = indexed_df.withColumn("task", spark_partition_id()).collect()
    assert rows == sorted(rows) and len({row.task for row in rows}) == 8


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_rejects_null_or_duplicate_primary_key(spark, keys):
    with pytest.raises(KeyConstraintError):
        require_primary_key(
            create_local_df(spark, [(key,) for key in keys], "key int"), ["key"]
        )


def _find_top_k_brute_force(queries, items, similarity_fn, is_candidate):
    for query_id, features, *blocks in queries:
        scores = [
            (item[0], similarity_fn(features, item[1]))
            for item in items
            if is_candidate(blocks, item)
        ]
        scores.sort(key=lambda hit: (-round(hit[1], 9), hit[0].encode()))
        yield from (
            (query_id, rank, *hit) for rank, hit in enumerate(scores[:3], start=1)
        )


@pytest.mark.parametrize("part_values", [10**6, 150], ids=["broadcast", "in parts"])
@pytest.mark.parametrize("blocked", [False, True], ids=["all items", "own block"])
def test_top_k_vector_search_matches_brute_force(spark, part_values, blocked):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 4)).tolist()
    items = [
        (f"{'éZa'[i % 3]}{i}", vectors[0 if i % 3 == 0 else i % 40], i % 4)
        for i in range(90)
    ]
    items.append(("alone in its block", vectors[1], 4))
    queries = [(i, vectors[i], i % 6) for i in range(30)]
    input_dfs = [
        create_local_df(
            spark, rows, f"{key_ddl}, features array<double>, block int"
        ).drop("" if blocked else "block")
        for rows, key_ddl in ((queries, "query int"), (items, "item string"))
    ]
    matches_df = top_k_matches(*input_dfs, vector_cosine, 3, part_values)
    assert ("CoGroups" in get_physical_plan(matches_df)) == (part_values == 150)

    def cosine(a, b):
        return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))

    assert_same_rows(
        matches_df,
        _find_top_k_brute_force(
            queries,
            items,
            cosine,
            lambda blocks, item: not blocked or item[2] in blocks,
        ),
    )


@pytest.mark.parametrize("part_values", [10**6, 100], ids=["broadcast", "in parts"])
def test_top_k_token_search_matches_brute_force(spark, part_values):
    rng = np.random.default_rng(2)
    token_lists = [
        rng.choice(list("abcdefg"), size=rng.integers(6)).tolist() for _ in range(70)
    ]
    queries = list(enumerate(token_lists[:20]))
    items = [(f"i{i}", tokens) for i, tokens in enumerate(token_lists[20:])]

    def cosine(a, b):
        a, b = ([tokens.count(token) for token in "abcdefg"] for tokens in (a, b))
        return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b) or 1))

    matches_df = top_k_matches(
        create_local_df(spark, queries, "query int, features array<string>"),
        create_local_df(spark, items, "item string, features array<string>"),
        token_cosine,
        3,
        part_values,
    )
    assert_same_rows(
        matches_df, _find_top_k_brute_force(queries, items, cosine, lambda *_: True)
    )


def test_area_under_roc_counts_ties_as_half_and_skips_unlabelled_rows(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.99, None)]
    assert (
        area_under_roc(
            create_local_df(spark, rows, "score double, label boolean"),
            "score",
            "label",
        )
        == 3.5 / 4
    )


def test_loads_latest_saved_classifier(spark, workspace):
    model_dir = workspace.path("model")
    with pytest.raises(LookupError):
        TokenFeatureClassifier.load(spark, model_dir)
    for label in ("old", "new"):
        training_df = create_local_df(
            spark, [(["x"], label)], "cues array<string>, kind string"
        )
        TokenFeatureClassifier.fit(training_df, "kind").save(spark, model_dir)
    assert TokenFeatureClassifier.load(spark, model_dir).labels == ["new"]
