"""Evaluate responses against natural-language guidelines, using parsed rules or classifiers trained on human labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    format_number,
    inline,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from storelens.functions.text import fold_case
from storelens.operators.classification import TokenFeatureClassifier
from storelens.operators.frames import run_concurrently, materialize, union_all
from storelens.operators.joins import balanced_join
from storelens.plans.assistant.classifiers import PASS_THRESHOLD, response_cues
from storelens.plans.assistant.guideline_rules import Rule, parse_rule
from storelens.sources.tables import Source, read_table

GUIDELINES = {
    "citation": "The response should name the tool or data source behind its answer.",
    "brevity": "The response must be at most 120 words long.",
    "privacy": "The response must not bring up personal data.",
    "no_dead_end": 'The response should never say "try again later" or "could not find".',
}

# Limit the plan size: each guideline adds an expression or a model to the same query plan.
MAX_GUIDELINES = 1000
UNSUPPORTED_GUIDELINE_MESSAGE = "No way to check this guideline is known."


def apply_guidelines(traces: DataFrame, guidelines: Mapping[str, str]) -> DataFrame:
    """Return one verdict per trace and guideline. Unsupported guidelines get null verdicts and a rationale saying so."""
    return _judge_with_rules(
        traces,
        {name: parse_rule(text, "response") for name, text in guidelines.items()},
    )


def judge_guidelines(
    spark: SparkSession, source: Source, guidelines: Mapping[str, str] = GUIDELINES
) -> DataFrame:
    """Evaluate every recorded response against each guideline, returning a verdict and its rationale."""
    return apply_guidelines(read_table(spark, source, "agent_traces"), guidelines)


def judge_stored_guidelines(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate every recorded response against the guidelines in ``guideline_reviews``.

    A guideline that cannot be parsed as a rule falls back to a classifier trained on its labels, provided they include
    both classes; otherwise its verdicts are null. The ``method`` column records which approach was used.
    """
    labels = read_table(spark, source, "guideline_reviews")
    guideline_rows = (
        labels.filter("guideline_text IS NOT NULL")
        .groupBy("guideline_id")
        .agg(F.min("guideline_text"), expr("min(passed_label) < max(passed_label)"))
        .take(MAX_GUIDELINES + 1)
    )
    if len(guideline_rows) > MAX_GUIDELINES:
        raise ValueError(
            f"More than {MAX_GUIDELINES} guidelines cannot be judged in one run"
        )
    traces = materialize(
        read_table(spark, source, "agent_traces")
        .select("trace_id", "response_text")
        .distinct()
    )
    rules, classifier_tasks = {}, []
    for guideline_id, text, has_both_classes in guideline_rows:
        if (rule := parse_rule(text, "response")) or not has_both_classes:
            rules[str(guideline_id)] = rule
        else:
            classifier_tasks.append(
                partial(_judge_with_classifier, traces, labels, guideline_id)
            )
    rule_verdicts = _judge_with_rules(traces, rules).withColumn(
        "method", expr("nvl2(passed, 'rule', NULL)")
    )
    verdicts = union_all([rule_verdicts, *run_concurrently(spark, classifier_tasks)])
    return verdicts.selectExpr(
        "trace_id", "bigint(guideline) AS guideline_id", "passed", "method", "rationale"
    )


def _judge_with_rules(traces: DataFrame, rules: Mapping[str, Rule | None]) -> DataFrame:
    """Evaluate all rules in a single pass, deduplicating afterwards to avoid shuffling the response text."""
    fallback_rule = Rule(lit(None).cast("boolean"), lit(UNSUPPORTED_GUIDELINE_MESSAGE))
    verdicts = array(
        *(struct(lit(name), *(rule or fallback_rule)) for name, rule in rules.items())
    )
    typed_verdicts = verdicts.cast(
        "array<struct<guideline: string, passed: boolean, rationale: string>>"
    )
    return (
        traces.select("trace_id", fold_case("response_text").alias("response"))
        .select("trace_id", typed_verdicts.alias("verdicts"))
        .distinct()
        .select("trace_id", inline("verdicts"))
    )


def _judge_with_classifier(
    traces: DataFrame, labels: DataFrame, guideline: int
) -> DataFrame:
    train_labels = (
        labels.filter(col("guideline_id") == guideline)
        .select("trace_id", "passed_label")
        .dropna()
    )
    model = TokenFeatureClassifier.fit(
        response_cues(balanced_join(train_labels, traces, ["trace_id"])), "passed_label"
    )
    pass_prob = coalesce(
        try_element_at("chances", lit("true")), when(size("chances") > 0, 0.0)
    )
    rationale = concat(
        lit("Like responses kept it with a chance of "),
        format_number(pass_prob, 2),
        lit("."),
    )
    return model.predict(response_cues(traces)).select(
        "trace_id",
        lit(str(guideline)).alias("guideline"),
        (pass_prob >= PASS_THRESHOLD).alias("passed"),
        coalesce(rationale, lit(UNSUPPORTED_GUIDELINE_MESSAGE)).alias("rationale"),
        when(pass_prob.isNotNull(), "learned").alias("method"),
    )
