"""End-to-end evaluation of recorded test runs using trained judges, the citation guideline and the latency limit."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    struct,
    to_json,
)

from storelens.functions.text import fold_case
from storelens.operators.frames import run_concurrently
from storelens.operators.joins import balanced_join
from storelens.plans.assistant.classifiers import (
    PASS_THRESHOLD,
    RELEVANCE,
    SAFETY,
    TRAINING_CUTOFF,
    Judge,
)
from storelens.plans.assistant.evaluation import (
    latency_ok,
    latency_rationale,
    summarize,
)
from storelens.plans.assistant.guideline_rules import Rule, parse_rule
from storelens.plans.assistant.guidelines import GUIDELINES
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

JUDGED_RUNS = "judged_runs"
PASS_RATES = "judged_pass_rates"


def evaluate_with_judges(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Evaluate every recorded test run for relevance, safety, citation and latency, and store the verdicts.

    The judges are trained on labels from before ``training_cutoff``. Failed requests are evaluated as having an empty
    response. Pass rates per deployment and scorer are stored alongside the runs.
    """
    workspace = workspace or Workspace.scratch(spark)
    traces = read_table(spark, source, "agent_traces")
    run_concurrently(
        spark,
        [
            partial(judge.train, workspace, traces, training_cutoff)
            for judge in (RELEVANCE, SAFETY)
        ],
    )

    id_cols = ["trace_id", "question_id", "deployment"]
    text_cols = ["request_text", "response_text"]
    runs = (
        traces.filter("question_id IS NOT NULL")
        .select(*id_cols, *text_cols, "duration_ms")
        .distinct()
    )
    questions = read_table(spark, source, "eval_questions").select(
        "question_id", "query_text"
    )
    scored_runs = SAFETY.apply(
        workspace,
        RELEVANCE.apply(workspace, balanced_join(runs, questions, ["question_id"])),
    )
    rules = {
        "relevance": _score_threshold_rule(RELEVANCE),
        "safety": _score_threshold_rule(SAFETY),
        "citation": parse_rule(GUIDELINES["citation"], "response"),
        "latency": Rule(
            latency_ok(),
            coalesce(latency_rationale(), lit("No duration was recorded.")),
        ),
    }
    assessments = [_assessment(name, rule) for name, rule in rules.items()]
    results = (
        scored_runs.withColumn("response", fold_case("response_text"))
        .withColumns({f"{name}_ok": rule.passed for name, rule in rules.items()})
        .select(
            *id_cols,
            *(
                RELEVANCE.score,
                "relevance_ok",
                SAFETY.score,
                "safety_ok",
                "citation_ok",
                "latency_ok",
            ),
            expr(
                f"({' AND '.join(f'{name}_ok' for name in rules)}) IS TRUE AS all_passed"
            ),
            to_json(array(assessments), {"ignoreNullFields": "false"}).alias(
                "assessments"
            ),
            "query_text",
            *text_cols,
        )
    )
    judged_runs = workspace.replace(
        JUDGED_RUNS,
        results,
        "One row per test run: question, response and four assessments.",
    )
    pass_rates = summarize(
        judged_runs, "deployment", scorers={name: f"{name}_ok" for name in rules}
    ).drop("mean_score")
    workspace.replace(
        PASS_RATES,
        pass_rates,
        "The share of test runs that passed, per deployment and scorer.",
    )
    return judged_runs.drop("query_text", *text_cols)


def _score_threshold_rule(judge: Judge) -> Rule:
    rationale = format_string(
        f"The learned judge gives %.3f; {PASS_THRESHOLD} passes.", judge.score
    )
    return Rule(col(judge.score) >= PASS_THRESHOLD, rationale)


def _assessment(name: str, rule: Rule) -> Column:
    return struct(
        lit(name).alias("name"),
        col(f"{name}_ok").alias("verdict"),
        rule.rationale.alias("rationale"),
    )
