"""A positive-unlabelled (PU) text quality classifier, trained without negative examples.

The corpus is a mixture of positive (high-quality) and negative texts, and the trusted texts are the labelled positives.
Given the positive class *prior*, the negative-class risk is the loss on the corpus minus the prior times the loss on
the trusted texts. This estimate is unbiased, but overfitting drives it below zero, so it is clamped at zero (Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

With a linear model and the logistic loss, the risk is the maximum of two convex functions, so a few Newton steps
minimise it. Each step is one pass over the stored features of all documents and returns fixed-size aggregates.

The prior comes from best-bin estimation (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021): an
initial model's top bin is almost all positive, so the corpus fraction in it is the prior times the trusted fraction.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from storelens.llm.arrays import to_binary_array, to_byte_buffer, split_batches
from storelens.llm.columns import null_to_empty
from storelens.llm.scratch import Scratch
from storelens.llm.text_shape import NUM_FEATURES, extract_shape_features
from storelens.operators.frames import materialize, create_local_df
from storelens.operators.joins import balanced_join
from storelens.session import compute_task_count

log = logging.getLogger(__name__)

# L2 regularisation strength. Divided by sqrt(number of trusted texts) to scale with the standard error of their mean.
RIDGE_PENALTY = 0.003

_MOST_STEPS, _SETTLED = 50, 1e-4
_SCORE_BINS, _DOUBT = 1024, 0.1
_BATCH_BYTES = 4 << 20
_MODEL_SCHEMA = "weights array<double>, prior double"
_FEWEST_TASK_ROWS = 20_000
_MOST_TASK_ROWS = 2_000_000
_SUMS_AT_ONCE = 32


@dataclass(frozen=True)
class QualityModel:
    """Linear model: a weight per ``extract_shape_features`` feature, then the bias, and the ``prior`` used to fit."""

    weights: np.ndarray
    prior: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so that later batches can be scored on the same scale."""
        create_local_df(
            spark, [(self.weights.tolist(), self.prior)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        weights, prior = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        if len(weights) != NUM_FEATURES + 1:
            raise ValueError(
                f"{path} has weights for {len(weights) - 1} features, but texts have {NUM_FEATURES}"
            )
        return cls(np.array(weights), prior)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, predicted)`` per row: the probability of high quality, and 1 if >= 0.5, else 0."""
        return self._score_features(_extract_features(documents))

    def _score_features(self, features: DataFrame) -> DataFrame:
        score_udf = arrow_udf(
            lambda encoded: pa.array(
                _sigmoid(_to_design_matrix(encoded) @ self.weights)
            ),
            "double",
        )
        scored = features.select("doc_id", score_udf("features").alias("score"))
        return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = RIDGE_PENALTY,
) -> tuple[DataFrame, QualityModel]:
    """Fit on all documents, with each ``doc_id`` in ``trusted`` as a positive. Return the scores and the model.

    The ``prior`` is estimated if not given. Scores depend only on ``text``, so identical texts score the same. Null
    text is scored as an empty string, and long texts are never truncated. Every row is used and scored, including
    duplicates and rows with a null id; trusted ids are deduplicated. With no trusted texts all scores are 0.5, and an
    empty input returns no rows.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("The prior is a share above 0")
    with Scratch(documents.sparkSession) as scratch:
        features = scratch.store(_extract_features(documents))
        labelled = balanced_join(
            features,
            trusted.selectExpr("doc_id", "true AS trusted").distinct(),
            ["doc_id"],
            "left",
        )
        examples = scratch.store(
            labelled.selectExpr("features", "trusted IS TRUE AS trusted")
        )
        model = _fit(examples, prior, ridge)
        return materialize(model._score_features(features)), model


def estimate_best_bin_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive class prior from the trusted and unlabelled score histograms, in ascending score order.

    Each threshold gives an upper bound. Take the lowest after allowing for sampling error, and reduce it by two
    standard errors: an overestimate forces negatives into the positive class, while an underestimate only damps scores.
    """
    if not trusted.any():
        return 0.5
    trusted_tail, corpus_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted, unlabelled)
    )
    error = sum(
        math.sqrt(math.log(4 / _DOUBT) / (2 * counts.sum()))
        for counts in (trusted, unlabelled)
    )
    trusted_tail, corpus_tail = (
        trusted_tail[trusted_tail > 0],
        corpus_tail[trusted_tail > 0],
    )
    best = np.argmin((corpus_tail + error) / trusted_tail)
    variance = (1 / trusted_tail[best] - 1) / trusted.sum() + (
        1 / corpus_tail[best] - 1
    ) / unlabelled.sum()
    return min(float(corpus_tail[best] / trusted_tail[best]), 1.0) * math.exp(
        -2 * math.sqrt(variance)
    )


class _QuadraticApproximation(NamedTuple):
    """Second-order Taylor approximation of a convex function of the weights: its value, gradient and Hessian."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    def after(self, step: np.ndarray) -> float:
        return self.value + step @ (self.slope + self.curvature @ step / 2)


def _fit(examples: DataFrame, prior: float | None, ridge: float) -> QualityModel:
    num_tasks = compute_task_count(
        examples.sparkSession, examples.count(), _FEWEST_TASK_ROWS, _MOST_TASK_ROWS
    )
    weights = np.zeros(NUM_FEATURES + 1)
    if prior is None:
        # Evaluate the initial model on held-out texts. Hashing the features keeps duplicates in the same split.
        is_train = xxhash64("features") % 2 == 0
        weights = _minimize_risk(
            examples.filter(is_train), num_tasks, weights, 0.5, ridge
        )
        prior = estimate_best_bin_prior(
            *_compute_score_histograms(examples.filter(~is_train), num_tasks, weights)
        )
        log.info("About %.1f%% of the corpus is like the trusted texts", 100 * prior)
    return QualityModel(
        _minimize_risk(examples, num_tasks, weights, prior, ridge), prior
    )


def _minimize_risk(
    examples: DataFrame, num_tasks: int, weights: np.ndarray, prior: float, ridge: float
) -> np.ndarray:
    """Minimise the non-negative risk with Newton's method, halving any step that increases it."""
    step, risk = np.zeros_like(weights), math.inf
    for _ in range(_MOST_STEPS):
        approximations = _compute_risks(
            examples, num_tasks, weights + step, prior, ridge
        )
        if not approximations:
            break
        if (new_risk := max(approx.value for approx in approximations)) > risk:
            step = step / 2
            continue
        weights, risk, step = weights + step, new_risk, _newton_step(*approximations)
        if risk - max(approx.after(step) for approx in approximations) < _SETTLED:
            break
    return weights


def _compute_risks(
    examples: DataFrame, num_tasks: int, weights: np.ndarray, prior: float, ridge: float
) -> list[_QuadraticApproximation]:
    """Approximate the regularised positive-class risk and unbiased total risk. Return ``[]`` if no text is trusted."""

    def compute_batch_stats(features: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        def compute_loss_stats(rows: np.ndarray) -> np.ndarray:
            logits = rows @ weights
            probs = _sigmoid(logits)
            loss = np.full(len(weights), np.logaddexp(0, logits).sum())
            weighted_rows = rows * np.sqrt(probs * (1 - probs))[:, None]
            return np.vstack(
                [rows.sum(axis=0), loss, probs @ rows, weighted_rows.T @ weighted_rows]
            )

        return np.stack(
            [compute_loss_stats(features[is_trusted]), compute_loss_stats(features)]
        )

    sums = _tree_aggregate(
        examples, num_tasks, compute_batch_stats, (2, len(weights) + 3, len(weights))
    )
    # The last feature is always 1, so its sum is the number of texts.
    counts = sums[:, 0, -1]
    if not counts[0]:
        return []
    trusted_means, corpus_means = sums / counts[:, None, None]
    penalty = ridge / math.sqrt(counts[0])

    def approximate_risk(negative_stats: np.ndarray) -> _QuadraticApproximation:
        """Build the approximation, using that the positive-label loss is the negative-label loss minus the logit."""
        return _QuadraticApproximation(
            negative_stats[1, 0]
            - prior * trusted_means[0] @ weights
            + penalty * weights @ weights / 2,
            negative_stats[2] - prior * trusted_means[0] + penalty * weights,
            negative_stats[3:] + penalty * np.eye(len(weights)),
        )

    return [approximate_risk(prior * trusted_means), approximate_risk(corpus_means)]


def _newton_step(
    positive: _QuadraticApproximation, unbiased: _QuadraticApproximation
) -> np.ndarray:
    """Return the step that minimises the maximum of two quadratics, by bisecting on their convex combination."""
    low, high = 0.0, 1.0
    for _ in range(20):
        alpha = (low + high) / 2
        hessian = alpha * positive.curvature + (1 - alpha) * unbiased.curvature
        step = -np.linalg.solve(
            hessian, alpha * positive.slope + (1 - alpha) * unbiased.slope
        )
        low, high = (
            (alpha, high)
            if positive.after(step) > unbiased.after(step)
            else (low, alpha)
        )
    return step


def _compute_score_histograms(
    examples: DataFrame, num_tasks: int, weights: np.ndarray
) -> np.ndarray:
    def compute_batch_histograms(
        features: np.ndarray, is_trusted: np.ndarray
    ) -> np.ndarray:
        bins = np.rint(_sigmoid(features @ weights) * (_SCORE_BINS - 1)).astype(
            np.int64
        )
        return np.stack(
            [
                np.bincount(subset, minlength=_SCORE_BINS)
                for subset in (bins[is_trusted], bins)
            ]
        )

    return _tree_aggregate(
        examples, num_tasks, compute_batch_histograms, (2, _SCORE_BINS)
    )


def _tree_aggregate(
    examples: DataFrame,
    num_tasks: int,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn(features, is_trusted)`` over all examples, using tree aggregation with bounded fan-in."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(
                _to_design_matrix(batch["features"]),
                batch["trusted"].to_numpy(zero_copy_only=False),
            )
        yield pa.record_batch({"total": [total.tobytes()]})

    def merge_totals(totals: pa.Table) -> np.ndarray:
        return (
            to_byte_buffer(totals["total"].combine_chunks())[0]
            .view(np.float64)
            .reshape(-1, *shape)
            .sum(axis=0)
        )

    totals = examples.coalesce(num_tasks).mapInArrow(sum_partition, "total binary")
    while (num_tasks := math.ceil(num_tasks / _SUMS_AT_ONCE)) > 1:
        grouped = totals.withColumn(
            "group", pmod(xxhash64("total"), lit(num_tasks))
        ).groupBy("group")
        totals = grouped.applyInArrow(
            lambda group: pa.table({"total": [merge_totals(group).tobytes()]}),
            "total binary",
        )
    return merge_totals(totals.toArrow())


def _extract_features(documents: DataFrame) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            quantized = np.rint(255 * extract_shape_features(batch["text"])).astype(
                np.uint8
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "features": to_binary_array(quantized)}
            )

    texts = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(featurize, "doc_id bigint, features binary")


def _to_design_matrix(features: pa.Array) -> np.ndarray:
    """Decode the stored one-byte features into a design matrix with a trailing bias column of ones."""
    matrix = np.ones((len(features), NUM_FEATURES + 1))
    np.divide(
        to_byte_buffer(features)[0].reshape(-1, NUM_FEATURES), 255, out=matrix[:, :-1]
    )
    return matrix


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
