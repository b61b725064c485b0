"""Tests for the quality rules against reference SQL, held-out labels and hand-computed values."""

import math
from collections import Counter

import pytest

from storelens.llm import quality
from storelens.llm.quality import (
    fit_log_ratios,
    evaluate_quality,
    filter_quality_documents,
)
from storelens.llm.queries import quality_verdicts
from storelens.llm.queries_sql import TEXT_STATISTICS
from storelens.llm.tables import read_corpus_table, read_trusted_ids
from storelens.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    run_reference_sql,
    documents,
    make_duplicate_and_null_id_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

NEUTRAL_WEIGHTS = [0.0]


def test_statistics_match_reference_sql_without_a_shuffle(spark, sample):
    result_df = quality_verdicts(spark, sample)
    assert_native_plan(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = run_reference_sql(
        TEXT_STATISTICS, documents=read_corpus_table(spark, sample, "documents")
    )
    assert_same_rows(
        result_df.select(expected.column_names), collect_sorted_tuples(expected)
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_edge_case_statistics_match_reference_sql(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    expected = run_reference_sql(
        TEXT_STATISTICS, documents=docs_df.select("doc_id", "text")
    )
    assert_same_rows(
        evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df)).select(
            expected.column_names
        ),
        collect_sorted_tuples(expected),
    )


def test_base_rules_at_boundary_values(spark):
    repeated_phrase = "a b c d e X a b c d e"
    docs_df = documents(
        spark,
        [
            generate_text(0, 9),
            generate_text(0, 10),
            f"{repeated_phrase} {generate_text(0, 39)}",
            f"{repeated_phrase} {generate_text(0, 38)}",
            None,
        ],
    )
    result_df = evaluate_quality(docs_df, NEUTRAL_WEIGHTS).select(
        "doc_id", "n_repeat_words", "kept"
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 0, False),
        (1, 0, True),
        (2, 10, True),
        (3, 10, False),
        (4, 0, False),
    ]
    assert collect_sorted_tuples(
        filter_quality_documents(docs_df, NEUTRAL_WEIGHTS)
    ) == collect_sorted_tuples(docs_df.filter("doc_id IN (1, 2)"))


def test_score_is_mean_log_ratio_and_threshold_is_inclusive(spark):
    docs_df = documents(spark, [generate_text(0, 16), generate_text(1, 512)])
    assert (
        collect_sorted_tuples(
            evaluate_quality(docs_df, [-0.5], threshold=-0.5).select(
                "log_ratio", "kept"
            )
        )
        == [(-0.5, True)] * 2
    )
    assert filter_quality_documents(docs_df, [-0.5], threshold=-0.4).isEmpty()


def test_log_ratios_compare_trusted_and_expected_counts(spark):
    docs_df = documents(spark, ["good"] * 12 + ["junk"] * 36)
    log_ratios = sorted(
        filter(None, fit_log_ratios(docs_df, docs_df.filter("text = 'good'")))
    )
    assert log_ratios == pytest.approx(
        [math.log(4 / 13)] * 3 + [math.log(16 / 7)] * 3, abs=1e-4
    )


@pytest.mark.parametrize("slots", [1, 1 << 20])
def test_log_ratios_are_unchanged_when_trusted_ids_exceed_broadcast_limit(
    spark, no_broadcast, monkeypatch, slots
):
    base_df = documents(spark, [generate_text(seed, 12) for seed in range(90)]).select(
        "doc_id", "text"
    )
    docs_df = base_df.union(make_duplicate_and_null_id_rows(spark, "a b c"))
    trusted_df = create_local_df(
        spark, [(doc_id,) for doc_id in [*range(30), 7, None, -1]], "doc_id int"
    )
    expected = fit_log_ratios(docs_df, trusted_df, 512)
    monkeypatch.setattr(quality, "BROADCAST_IDS", 10)
    monkeypatch.setattr(quality, "_SIEVE_SLOTS", slots)
    assert fit_log_ratios(docs_df, trusted_df, 512) == expected


def test_scores_and_filter_decisions_match_reference(spark):
    texts = [generate_text(seed, 40) for seed in range(40)] + [
        generate_text(seed, 40).replace(" ", "!! ") for seed in range(40, 70)
    ]
    bigrams = [
        (i, *bigram)
        for i, text in enumerate(texts)
        for bigram in zip([None, *text.split()], text.split())
    ]
    # The reference computation uses Spark only for hashing.
    hashed_df = create_local_df(
        spark, bigrams, "doc_id int, before string, word string"
    ).selectExpr(
        "doc_id",
        "explode(array(hash(word), hash(before, word, 2), hash(right(word, 2), 0)))",
    )
    doc_buckets = [(doc_id, value % 512) for doc_id, value in hashed_df.collect()]
    corpus_counts, trusted_counts = (
        Counter(bucket for doc_id, bucket in doc_buckets if doc_id < limit)
        for limit in (70, 20)
    )
    log_ratios = {
        b: math.log(
            (trusted_counts[b] + 4)
            / (corpus_counts[b] * trusted_counts.total() / corpus_counts.total() + 4)
        )
        for b in corpus_counts
    }
    expected = [
        sum(log_ratios[bucket] for doc_id, bucket in doc_buckets if doc_id == i) / 120
        for i in range(70)
    ]
    docs_df = documents(spark, texts)
    actual = (
        evaluate_quality(
            docs_df, fit_log_ratios(docs_df, docs_df.filter("doc_id < 20"), 512)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.log_ratio for row in actual] == pytest.approx(expected, abs=1e-4)
    assert (
        [row.kept for row in actual]
        == [score >= -0.5 for score in expected]
        == [True] * 40 + [False] * 30
    )


def test_filter_decisions_agree_with_held_out_labels(spark, sample):
    docs_df = read_corpus_table(spark, sample, "documents")
    log_ratios = fit_log_ratios(
        docs_df, read_trusted_ids(spark, sample).filter("doc_id % 2 = 0")
    )
    held_out_df = evaluate_quality(docs_df, log_ratios).join(
        read_corpus_table(spark, sample, "labels").filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.1


def test_evaluates_every_row_and_handles_empty_input(spark):
    result_df = evaluate_quality(
        make_duplicate_and_null_id_rows(spark, generate_text(0, 20)), NEUTRAL_WEIGHTS
    ).select("doc_id", "kept")
    assert collect_sorted_tuples(result_df) == [(7, True), (7, True), (None, True)]
    empty_df = documents(spark, [])
    assert (
        not any(fit_log_ratios(empty_df, empty_df))
        and evaluate_quality(empty_df, NEUTRAL_WEIGHTS).isEmpty()
    )
