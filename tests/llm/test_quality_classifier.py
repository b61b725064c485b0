"""Tests for the positive-unlabelled classifier: held-out recall, class prior estimation and risk minimisation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from storelens.llm.quality_classifier import (
    RIDGE_PENALTY,
    QualityModel,
    _tree_aggregate,
    estimate_best_bin_prior,
    classify_quality,
)
from storelens.llm.queries import quality_scores
from storelens.llm.tables import read_corpus_table
from storelens.llm.text_shape import NUM_FEATURES, extract_shape_features
from storelens.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_duplicate_and_null_id_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


def _ids(spark, ids):
    return with_conflicting_columns(
        create_local_df(spark, [(doc_id,) for doc_id in ids], "doc_id bigint")
    )


def _make_low_quality_text(seed):
    """Generate synthetic text with one of three quality defects, selected by the seed."""
    words = generate_text(seed, 80).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:3] * 30)][
        seed % 3
    ]


def test_held_out_recall_is_high_for_both_classes(spark, sample):
    scores_df = quality_scores(spark, sample)
    rows = collect_dicts(
        scores_df.filter("held_out").join(
            read_corpus_table(spark, sample, "labels"), "doc_id"
        )
    )
    recalls = [
        np.mean([row["predicted"] == label for row in rows if row["quality"] == label])
        for label in (0, 1)
    ]
    assert scores_df.count() == 1000 and recalls[0] >= 0.8 and recalls[1] >= 0.97


def test_recovers_prior_of_known_mixture_and_minimises_non_negative_risk(
    spark, no_broadcast
):
    texts = [
        *(generate_text(seed, 80) for seed in range(1200)),
        *map(_make_low_quality_text, range(800)),
        *EDGE_CASE_TEXTS,
    ]
    trusted_ids = random.Random(0).sample(range(1200), 400)
    scores_df, model = classify_quality(
        documents(spark, texts),
        _ids(spark, [*trusted_ids, *trusted_ids[:50], None, -1]),
    )
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(scores_df)}
    assert model.prior == pytest.approx(0.6, abs=0.06) and all(
        0 <= row["score"] <= 1 for row in rows_by_id.values()
    )
    assert [rows_by_id[doc_id]["predicted"] for doc_id in range(2000)] == [1] * 1200 + [
        0
    ] * 800
    assert rows_by_id[texts.index(None)]["score"] == pytest.approx(
        rows_by_id[texts.index("")]["score"]
    )
    assert_same_rows(
        model.score(documents(spark, texts)), collect_sorted_tuples(scores_df)
    )

    quantised_features = (
        np.rint(255 * extract_shape_features(pa.array([text or "" for text in texts])))
        / 255
    )
    design_matrix = np.column_stack([quantised_features, np.ones(len(texts))])

    def compute_risk(weights):
        positive_loss, negative_loss = (
            np.logaddexp(0, sign * design_matrix @ weights) for sign in (-1, 1)
        )
        negative_risk = max(
            0, negative_loss.mean() - model.prior * negative_loss[trusted_ids].mean()
        )
        return (
            model.prior * positive_loss[trusted_ids].mean()
            + negative_risk
            + RIDGE_PENALTY / len(trusted_ids) ** 0.5 * weights @ weights / 2
        )

    perturbed_weights = [
        *(
            model.weights
            + np.random.default_rng(0).normal(0, 0.05, (200, NUM_FEATURES + 1))
        )
    ]
    assert (
        compute_risk(model.weights)
        <= min(
            map(
                compute_risk,
                [*perturbed_weights, 0.9 * model.weights, 1.1 * model.weights],
            )
        )
        + 2e-4
    )


def test_loaded_model_preserves_scores_and_rejects_feature_count_mismatch(
    spark, tmp_path
):
    model = QualityModel(np.random.default_rng(0).normal(size=NUM_FEATURES + 1), 0.7)
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded.prior == 0.7 and collect_sorted_tuples(
        loaded.score(docs_df)
    ) == collect_sorted_tuples(model.score(docs_df))
    QualityModel(np.zeros(3), 0.5).save(spark, str(tmp_path / "other"))
    with pytest.raises(ValueError, match="2 features"):
        QualityModel.load(spark, str(tmp_path / "other"))


def test_prior_estimate_is_robust_to_low_count_bins():
    two_standard_errors = 2 * (0.7 * 0.3 / 10_000) ** 0.5
    prior = estimate_best_bin_prior(np.array([0, 998, 2]), np.array([3000, 6998, 2]))
    assert prior == pytest.approx(0.7 - two_standard_errors, abs=0.001)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    unbatched_features = np.vstack(
        [extract_shape_features(pa.array([text])) for text in texts]
    )
    assert (
        np.array_equal(extract_shape_features(pa.array(texts)), unbatched_features)
        and 0 <= unbatched_features.min()
        and unbatched_features.max() <= 1
    )


def test_tree_aggregate_sums_across_partitions(spark):
    examples_df = spark.range(80, numPartitions=40).selectExpr(
        f"unhex(repeat('FF', {NUM_FEATURES})) features", "id < 7 trusted"
    )
    counts = _tree_aggregate(
        examples_df,
        40,
        lambda features, is_trusted: np.array([len(features), is_trusted.sum()]),
        (2,),
    )
    assert counts.tolist() == [80, 7]


def test_scores_are_neutral_without_trusted_ids_and_empty_for_empty_input(spark):
    scores_df, _ = classify_quality(
        make_duplicate_and_null_id_rows(spark, "a b"), _ids(spark, [])
    )
    assert_same_rows(scores_df, [(7, 0.5, 1), (7, 0.5, 1), (None, 0.5, 1)])
    assert classify_quality(documents(spark, []), _ids(spark, [1]))[0].isEmpty()
    with pytest.raises(ValueError, match="prior"):
        classify_quality(documents(spark, []), _ids(spark, []), prior=0)
