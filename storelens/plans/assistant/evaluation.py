"""Score recorded answers to the evaluation questions and compare deployments by those scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit, when

from storelens.functions.text import contains_any, normalize_phrases, fold_case
from storelens.operators.joins import balanced_join
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

LATENCY_LIMIT_MS = 15_000

# A response cites its source if it names one of the assistant's tools or a PDF file.
SOURCE_PHRASES = ("sql tool", "document search", ".pdf")

RESULTS_TABLE = "evaluation_results"

_SCORE_COLUMNS = ("fact_coverage", "cites_source", "latency_ok")
_SCORERS = {
    "fact_coverage": "fact_coverage",
    "citation": "cites_source",
    "latency": "latency_ok",
}


def latency_ok(limit_ms: int = LATENCY_LIMIT_MS) -> Column:
    return col("duration_ms") <= limit_ms


def latency_rationale(limit_ms: int = LATENCY_LIMIT_MS) -> Column:
    """Such as 'Latency 1.2s within 15s threshold'; null without a duration."""
    seconds = F.expr("string(round(duration_ms * 0.001, 1))")
    comparison = when(latency_ok(limit_ms), "s within ").otherwise("s exceeds ")
    return concat(
        lit("Latency "), seconds, comparison, lit(f"{limit_ms / 1000:g}s threshold")
    )


def score_runs(
    traces: DataFrame,
    questions: DataFrame,
    *extra_cols: str,
    sources: Sequence[str] = SOURCE_PHRASES,
) -> DataFrame:
    """Return one row of scores per trace of an evaluation question, including ``extra_cols``.

    Failed requests are scored too, with a missing response treated as empty. Traces are deduplicated after
    scoring, so response text goes through that shuffle only if it is in ``extra_cols``.
    """
    columns = ["trace_id", "question_id", "deployment", *extra_cols]
    expected_facts = questions.select(
        "question_id", "query_text", normalize_phrases("expected_facts").alias("facts")
    )
    return (
        balanced_join(
            traces.filter("question_id IS NOT NULL"), expected_facts, ["question_id"]
        )
        .withColumn("response", fold_case("response_text"))
        .select(
            *columns,
            F.expr(
                "try_divide(size(filter(facts, fact -> contains(response, fact))), size(facts)) AS fact_coverage"
            ),
            contains_any(col("response"), [name.lower() for name in sources]).alias(
                "cites_source"
            ),
            latency_ok().alias("latency_ok"),
        )
        .distinct()
    )


def summarize(
    scores: DataFrame, *group_cols: str, scorers: Mapping[str, str] = _SCORERS
) -> DataFrame:
    """Compute each scorer's mean score and fraction of perfect scores. ``scorers`` maps names to SQL expressions."""
    return (
        scores.selectExpr(
            *group_cols,
            *(f"double({expr}) AS {name}" for name, expr in scorers.items()),
        )
        .unpivot(list(group_cols), None, "scorer", "score")
        .groupBy(*group_cols, "scorer")
        .agg(
            count("score").alias("scored_runs"),
            avg("score").alias("mean_score"),
            F.expr("avg(int(score = 1)) AS pass_rate"),
        )
    )


def evaluate_agent(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Score each recorded evaluation answer for fact coverage, citation and latency, and save the results."""
    json_entries = ", ".join(
        f"nvl2({s}, to_json(named_struct('name', '{s}', 'value', {s})), NULL)"
        for s in _SCORE_COLUMNS
    )
    scores = _load_and_score_runs(spark, source, "query_text", "response_text")
    results = scores.selectExpr(
        "*", f"'[' || concat_ws(',', {json_entries}) || ']' AS assessments"
    )
    workspace = workspace or Workspace.scratch(spark)
    stored = workspace.replace(
        RESULTS_TABLE,
        results,
        "One row per evaluation run: question, response and assessments.",
    )
    return stored.drop("query_text", "response_text")


def evaluation_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean score and pass rate per deployment and scorer."""
    return summarize(_load_and_score_runs(spark, source), "deployment")


def latency_scores(
    spark: SparkSession, source: Source, limit_ms: int = LATENCY_LIMIT_MS
) -> DataFrame:
    """Check each traced request against the latency limit and add a rationale."""
    traces = (
        read_table(spark, source, "agent_traces")
        .select("trace_id", "duration_ms")
        .distinct()
    )
    return traces.withColumns(
        {"passed": latency_ok(limit_ms), "rationale": latency_rationale(limit_ms)}
    )


def deployment_regressions(
    spark: SparkSession,
    source: Source,
    baseline: str = "tool_calling",
    candidate: str = "supervisor",
) -> DataFrame:
    """Flag evaluation questions where the candidate deployment has a lower pass rate than the baseline.

    A run passes if it succeeded within the latency limit and its response contains every expected fact.
    """
    passed = F.expr(
        "int(trace_state = 'OK' AND latency_ok IS TRUE AND coalesce(fact_coverage, 1) = 1)"
    )
    outcomes = {"baseline": baseline, "candidate": candidate}
    outcomes = {
        variant: when(col("deployment") == name, passed)
        for variant, name in outcomes.items()
    }
    pass_rates = (
        _load_and_score_runs(spark, source, "trace_state")
        .filter(col("deployment").isin(baseline, candidate))
        .groupBy("question_id")
        .agg(
            *(
                count(outcome).alias(f"{variant}_runs")
                for variant, outcome in outcomes.items()
            ),
            *(
                avg(outcome).alias(f"{variant}_pass_rate")
                for variant, outcome in outcomes.items()
            ),
        )
    )
    return (
        read_table(spark, source, "eval_questions")
        .select("question_id")
        .join(pass_rates, "question_id", "left")
        .fillna({"baseline_runs": 0, "candidate_runs": 0})
        .selectExpr("*", "candidate_pass_rate < baseline_pass_rate AS regressed")
    )


def _load_and_score_runs(
    spark: SparkSession, source: Source, *extra_cols: str
) -> DataFrame:
    return score_runs(
        read_table(spark, source, "agent_traces"),
        read_table(spark, source, "eval_questions"),
        *extra_cols,
    )
