"""Tests for the Jaccard similarity join and near-duplicate clustering against brute-force references."""

import random
from itertools import combinations

import pytest

from storelens.llm import jaccard
from storelens.llm.components import find_connected_components
from storelens.llm.queries import near_duplicate_groups
from storelens.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from storelens.llm.scratch import Scratch
from storelens.llm.tables import read_corpus_table
from storelens.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    make_duplicate_and_null_id_rows,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def _make_near_duplicate_chains():
    """Generate chains of near-duplicates through successive small edits, so many pairs lie near the threshold."""
    rng = random.Random(0)
    texts = [generate_text(seed, size) for seed, size in enumerate((30, 60, 100, 150))]
    for i in range(160):
        words = rng.choice(texts).split()
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"edit{i % 50}"
        ] * rng.randint(0, 2)
        texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


def _assert_groups_match_sql(actual_df, docs_df):
    assert_same_rows(
        actual_df,
        collect_sorted_tuples(
            run_reference_sql(
                NEAR_DUPLICATE_GROUPS, documents=docs_df.select("doc_id", "text")
            )
        ),
    )


def test_sample_groups_match_reference_sql(spark, sample):
    _assert_groups_match_sql(
        near_duplicate_groups(spark, sample),
        read_corpus_table(spark, sample, "documents"),
    )


def test_groups_of_edge_cases_and_near_duplicate_chains_match_reference_sql(
    spark, no_broadcast
):
    at_threshold = [generate_text(7, 14), generate_text(7, 12)]
    below_threshold = [generate_text(8, 104), generate_text(8, 83)]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *at_threshold,
            *below_threshold,
            *_make_near_duplicate_chains(),
        ],
    )
    _assert_groups_match_sql(
        jaccard.cluster_near_duplicates(docs_df, shard_bytes=30_000), docs_df
    )


def test_pairs_match_brute_force_with_identical_shingle_sets_joined_once(spark):
    texts = _make_near_duplicate_chains()
    shingle_sets = [
        frozenset(zip(*(text.split()[offset:] for offset in range(3))))
        for text in texts
    ]
    canonical_ids = [
        doc_id
        for doc_id, shingles in enumerate(shingle_sets)
        if shingle_sets.index(shingles) == doc_id
    ]
    expected = [
        (shingle_sets.index(shingles), doc_id, 1.0)
        for doc_id, shingles in enumerate(shingle_sets)
        if doc_id not in canonical_ids
    ]
    for left, right in combinations(canonical_ids, 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left] | shingle_sets[right])
        if 100 * intersection_size >= 70 * union_size:
            expected.append((left, right, intersection_size / union_size))
    assert_same_rows(
        jaccard.find_similar_pairs(
            documents(spark, texts), percent=70, words=3, shard_bytes=20_000
        ),
        expected,
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = generate_text(0, 150)
    candidate_counts = []
    original_links = jaccard._links

    def links_spy(scratch, candidates, *args):
        candidate_counts.append(candidates.distinct().count())
        return original_links(scratch, candidates, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    docs_df = documents(
        spark,
        [
            *(replace_words(base_text, n % 150, by=f"x{n}") for n in range(1500)),
            generate_text(1, 150),
        ],
    )
    assert collect_sorted_tuples(
        jaccard.drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(docs_df.filter("doc_id IN (0, 1500)"))
    assert sum(candidate_counts) < 5 * 1500


def test_pages_sharing_a_template_generate_few_candidate_pairs(spark, monkeypatch):
    join_row_counts = []
    original_join = jaccard.balanced_join

    def join_spy(*args, many_to_many=False):
        joined_df = original_join(*args, many_to_many=many_to_many)
        join_row_counts.append(joined_df.count() if many_to_many else 0)
        return joined_df

    monkeypatch.setattr(jaccard, "balanced_join", join_spy)
    template = generate_text(0, 174)
    pages = [f"{template} {generate_text(seed, 30)}" for seed in range(1, 1001)]
    docs_df = documents(spark, [*pages, f"{template} {generate_text(-5000, 15)}"])
    assert (
        jaccard.cluster_near_duplicates(docs_df)
        .filter("component_id <> doc_id")
        .isEmpty()
    )
    assert 0 < sum(join_row_counts) < 20 * len(pages)


def test_duplicate_rows_count_once_and_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(
        jaccard.cluster_near_duplicates(make_duplicate_and_null_id_rows(spark, "a b"))
    ) == [(7, 1, 7)]
    assert jaccard.cluster_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        jaccard.cluster_near_duplicates(documents(spark, []), percent=0)


def test_long_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(-5, 95), 100)
    edges_df = create_local_df(
        spark,
        [*zip(nodes, nodes[1:]), (200, 200), (301, 300), (300, 301)],
        "a bigint, b bigint",
    )
    with Scratch(spark) as scratch:
        assert dict(
            collect_sorted_tuples(find_connected_components(scratch, edges_df))
        ) == dict.fromkeys(range(-4, 95), -5) | {301: 300}
