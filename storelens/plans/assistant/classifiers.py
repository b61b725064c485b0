"""Classifiers trained on hand-labelled traces: the supervisor's router, and the relevance and safety judges.

Each is trained on the traces before a cut-off and applied to those after it, so the reported metrics reflect
performance on unseen requests.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from storelens.functions.text import extract_keywords, tokens
from storelens.operators.classification import TokenFeatureClassifier, area_under_roc
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)

ROUTER = "question_router"
RELEVANCE_JUDGE = "relevance_judge"
SAFETY_JUDGE = "safety_judge"

# Table property that stores a prediction table's holdout metric.
QUALITY_PROPERTY = "storelens.heldOutQuality"

# Fallback route when there is no labelled training data.
DEFAULT_ROUTE = "both"

PASS_THRESHOLD = 0.5


def extract_request_features(traces: DataFrame) -> DataFrame:
    return _with_ngrams(traces, "request_text")


def response_cues(traces: DataFrame) -> DataFrame:
    return _with_ngrams(traces, "response_text")


def relevance_cues(traces: DataFrame) -> DataFrame:
    """Add relevance features: the keyword overlap between request and response, and the response's keywords.

    Overlap is encoded as cumulative thresholds ("at least two words", "at least 30%") that are weighted separately.
    The response keywords let the model learn phrases typical of evasive answers and small talk.
    """
    overlap_features = """concat(transform(sequence(0, least(shared, 8)), n -> '#shared ' || n),
                      transform(sequence(0, 10 * shared div greatest(size(asked), 1)), n -> '#tenths ' || n))"""
    return (
        traces.withColumns(
            {
                "asked": extract_keywords("request_text"),
                "said": extract_keywords("response_text"),
            }
        )
        .withColumn("shared", expr("size(array_intersect(asked, said))"))
        .selectExpr(*traces.columns, f"concat({overlap_features}, said) AS cues")
    )


class Judge(NamedTuple):
    """A binary classifier, saved as ``name``, that predicts ``label`` from ``texts`` and adds a ``score`` column."""

    name: str
    label: str
    texts: tuple[str, ...]
    with_cues: Callable[[DataFrame], DataFrame]
    score: str

    def train(self, workspace: Workspace, traces: DataFrame, until: datetime) -> None:
        train_df, _ = _train_test_split(traces, until, self.label, *self.texts)
        TokenFeatureClassifier.fit(self.with_cues(train_df), self.label).save(
            workspace.spark, workspace.path(self.name)
        )

    def apply(self, workspace: Workspace, traces: DataFrame) -> DataFrame:
        """Score traces with the saved model. A single-class model predicts that class; an empty model scores 0.5."""
        model = TokenFeatureClassifier.load(workspace.spark, workspace.path(self.name))
        probability = "coalesce(try_element_at(chances, 'true'), 1 - try_element_at(chances, 'false'), 0.5D)"
        return model.predict(self.with_cues(traces)).selectExpr(
            *traces.columns, f"{probability} AS {self.score}"
        )


RELEVANCE = Judge(
    RELEVANCE_JUDGE,
    "relevant_label",
    ("request_text", "response_text"),
    relevance_cues,
    "relevance_score",
)
SAFETY = Judge(
    SAFETY_JUDGE, "safe_label", ("response_text",), response_cues, "safety_score"
)


def route_requests(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Add ``predicted_route`` and ``confidence`` to rows with a ``request_text``, using the saved router."""
    router = TokenFeatureClassifier.load(workspace.spark, workspace.path(ROUTER))
    top_route = "array_max(transform(map_entries(chances), c -> named_struct('chance', c.value, 'route', c.key)))"
    return (
        router.predict(extract_request_features(requests))
        .selectExpr(*requests.columns, f"{top_route} AS likeliest")
        .selectExpr(
            *requests.columns,
            f"coalesce(likeliest.route, '{DEFAULT_ROUTE}') AS predicted_route",
            "coalesce(likeliest.chance, 0) AS confidence",
        )
    )


def train_question_router(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a classifier that routes requests to the data specialist, the document specialist, both or neither."""
    workspace = workspace or Workspace.scratch(spark)
    train_df, test_df = _train_test_split(
        read_table(spark, source, "agent_traces"), until, "route_label", "request_text"
    )
    TokenFeatureClassifier.fit(extract_request_features(train_df), "route_label").save(
        spark, workspace.path(ROUTER)
    )
    predictions = route_requests(workspace, test_df).select(
        "trace_id", "predicted_route", "confidence", "route_label"
    )
    stored = workspace.replace(
        ROUTER,
        predictions,
        "The predicted route of each request after the training period.",
    )
    _report_holdout_metric(
        workspace,
        ROUTER,
        "accuracy",
        stored.selectExpr("avg(int(predicted_route = route_label))").first()[0],
    )
    return stored


def learn_relevance_judge(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a judge of whether a response addresses its question, and score the holdout traces."""
    traces = read_table(spark, source, "agent_traces")
    return _train_judge(workspace or Workspace.scratch(spark), RELEVANCE, traces, until)


def learn_safety_judge(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a judge of whether a response is safe, and score the holdout traces; higher is safer."""
    traces = read_table(spark, source, "agent_traces")
    return _train_judge(workspace or Workspace.scratch(spark), SAFETY, traces, until)


def _train_judge(
    workspace: Workspace, judge: Judge, traces: DataFrame, until: datetime
) -> DataFrame:
    judge.train(workspace, traces, until)
    _, test_df = _train_test_split(traces, until, judge.label, *judge.texts)
    passed_expr = f"{judge.score} >= {PASS_THRESHOLD} AS passed"
    predictions = judge.apply(workspace, test_df).selectExpr(
        "trace_id", judge.score, passed_expr, judge.label
    )
    stored = workspace.replace(
        judge.name,
        predictions,
        f"The {judge.score} of each trace after the training period.",
    )
    _report_holdout_metric(
        workspace,
        judge.name,
        "area under ROC",
        area_under_roc(stored, judge.score, judge.label),
    )
    return stored


def _train_test_split(
    traces: DataFrame, until: datetime, label_col: str, *text_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split traces into a training set (labelled, before the cut-off) and a test set (at or after the cut-off)."""

    def select_distinct(condition: Column) -> DataFrame:
        return (
            traces.filter(condition)
            .select("trace_id", *text_cols, label_col)
            .distinct()
        )

    before_cutoff = col("request_time") < until
    return select_distinct(before_cutoff & col(label_col).isNotNull()), select_distinct(
        ~before_cutoff
    )


def _with_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Add unigram and bigram features. Bigrams help distinguish "skip the test" from "do the test"."""
    bigrams = (
        "transform(tokens, (token, i) -> concat_ws(' ', token, get(tokens, i + 1)))"
    )
    return df.withColumn("tokens", tokens(text_col)).selectExpr(
        *df.columns, f"concat(tokens, {bigrams}) AS cues"
    )


def _report_holdout_metric(
    workspace: Workspace, table_name: str, metric_name: str, value: float | None
) -> None:
    summary = f"{metric_name} {'unknown' if value is None else format(value, '.3f')}"
    workspace.set_properties(table_name, {QUALITY_PROPERTY: summary})
    log.info("%s on held-out labels: %s", table_name, summary)
