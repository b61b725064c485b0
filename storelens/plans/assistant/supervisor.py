"""Batch assistant: a supervisor routes questions to two specialist agents, which answer them in bulk.

Only the data specialist can reliably tell whether it understood a question, so it runs first. Refused questions fall
back to the document specialist. A two-part question, joined by ", and", may be answered by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr
from pyspark.sql.types import StructType

from storelens.folders import iter_committed_versions
from storelens.functions.text import fold_case, extract_keywords
from storelens.operators.frames import run_concurrently, materialize
from storelens.operators.joins import balanced_join
from storelens.plans.assistant.classifiers import ROUTER, route_requests
from storelens.plans.assistant.data_questions import answer_from_data
from storelens.plans.assistant.document_questions import answer_from_documents
from storelens.plans.assistant.evaluation import score_runs, summarize
from storelens.plans.search.inverted import refresh_inverted_index
from storelens.sources.schemas import SOURCE_SCHEMAS, SPAN_TYPE_DDL
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

DEPLOYMENT = "batch_supervisor"
DATA_ANSWERS_TABLE = "data_answers"
REFUSED = "REFUSED"

DIRECT_ANSWER = (
    "I can help with sales and stock figures, and with what the staff documents say."
)

# Longer responses are truncated to this many rows and point to the table that stores the full result.
MAX_QUOTED_ROWS = 10

# An unanswered message is small talk if it addresses the assistant, or has a greeting or thanks but no question word.
_GREETING_PATTERN = (
    r"\b(?:hi|hello|hey|good (?:morning|afternoon|evening)|thanks?|bye)\b"
)
_SMALL_TALK_PATTERN = rf"(?s)\byou\b|\A(?!.*\b(?:what|which|who|where|when|why|how)\b).*{_GREETING_PATTERN}"


def respond(workspace: Workspace, source: Source, questions: DataFrame) -> DataFrame:
    """Answer the questions, persist the full data answers, and return rows in the trace table's schema.

    ``route_label`` identifies the specialists a question concerns, or is 'direct' for small talk and for questions whose
    ``predicted_route`` is 'direct'. A question that is not fully answered has the state 'REFUSED'. Questions are
    processed as a batch, so there are no per-question durations.
    """
    predicted_direct = expr(
        "predicted_route = 'direct'"
        if "predicted_route" in questions.columns
        else "false"
    )
    requests = materialize(
        questions.select(
            "question_id",
            "query_text",
            "query_vector",
            predicted_direct.alias("advised"),
        )
    )
    # Parsing the questions uses few cores, so refresh the index concurrently.
    tasks = [
        lambda: materialize(
            _run_data_specialist(workspace, source, requests.filter("NOT advised"))
        ),
        lambda: refresh_inverted_index(workspace.spark, source, workspace),
    ]
    data_answers, index = run_concurrently(workspace.spark, tasks)
    fallback_questions = (
        requests.join(data_answers, "question_id")
        .filter("rest IS NOT NULL")
        .withColumn("query_text", col("rest"))
    )
    document_answers = answer_from_documents(
        fallback_questions, index, read_table(workspace.spark, source, "chunk_changes")
    ).selectExpr(
        "question_id", "chunk_ids", "answer_text AS quotes", "answered AS quoted"
    )
    is_unanswered = expr("figures IS NULL AND refusal IS NULL AND NOT quoted")
    outcomes = (
        requests.join(data_answers, "question_id", "left")
        .join(document_answers, "question_id", "left")
        .withColumn("refusal", expr("if(quoted AND NOT in_part, NULL, refusal)"))
        .withColumn(
            "direct",
            col("advised")
            | (is_unanswered & fold_case("query_text").rlike(_SMALL_TALK_PATTERN)),
        )
    )
    route_expr = """CASE WHEN direct THEN 'direct' WHEN figures IS NULL AND refusal IS NULL THEN 'documents'
                    WHEN in_part OR (figures IS NOT NULL AND rest IS NOT NULL) THEN 'both' ELSE 'data' END"""
    spans_expr = f"""concat(
        array({_span_sql(1, "NULL", "supervisor", "AGENT")}),
        if(advised, array(), array({_span_sql(2, 1, "data_specialist", "AGENT", failed="figures IS NULL")})),
        nvl2(figures, array({_span_sql(3, 2, "run_sql", "TOOL")}), array()),
        nvl2(quotes, array({_span_sql(4, 1, "document_specialist", "AGENT", failed="NOT quoted")},
                           {_span_sql(5, 4, "find_passages", "TOOL")},
                           {_span_sql(6, 5, "chunk_index", "RETRIEVER", chunk_ids="chunk_ids")}), array()))"""
    traces = outcomes.selectExpr(
        "question_id AS trace_id",
        "question_id",
        "current_timestamp() AS request_time",
        f"'{DEPLOYMENT}' AS deployment",
        f"if(direct OR (refusal IS NULL AND quoted IS NOT FALSE), 'OK', '{REFUSED}') AS trace_state",
        "query_text AS request_text",
        f"if(direct, '{DIRECT_ANSWER}', concat_ws(chr(10), figures, refusal || '.', quotes)) AS response_text",
        f"{spans_expr} AS spans",
        f"{route_expr} AS route_label",
    )
    return traces.to(StructType.fromDDL(SOURCE_SCHEMAS["agent_traces"]))


def run_agent_on_questions(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Run the supervisor on every evaluation question and persist the responses and traces.

    If the workspace has a trained router, it is used to identify the questions that need no specialist.
    """
    workspace = workspace or Workspace.scratch(spark)
    questions = read_table(spark, source, "eval_questions")
    if any(iter_committed_versions(spark, workspace.path(ROUTER))):
        questions = route_requests(
            workspace, questions.withColumn("request_text", col("query_text"))
        )
    traces = workspace.replace(
        "agent_traces",
        respond(workspace, source, questions),
        "The batch assistant's traces.",
    )
    return traces.selectExpr(
        *(
            "trace_id",
            "question_id",
            "deployment",
            "route_label AS route",
            "trace_state",
        ),
        *("request_text", "response_text", "duration_ms", "spans"),
    )


def evaluate_batch_agent(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Run the batch assistant on the evaluation questions and score it per route, as a baseline for deployments.

    The metrics are answer rate, fact coverage and citation. A refusal fails all three, regardless of its text.
    """
    traces = run_agent_on_questions(spark, source, workspace)
    scores = score_runs(
        traces, read_table(spark, source, "eval_questions"), "route", "trace_state"
    )
    answered_expr = "double(trace_state = 'OK')"
    scorers = {
        "answered": answered_expr,
        "fact_coverage": f"fact_coverage * {answered_expr}",
        "citation": f"double(cites_source) * {answered_expr}",
    }
    return summarize(scores, "route", scorers=scorers)


def _run_data_specialist(
    workspace: Workspace, source: Source, questions: DataFrame
) -> DataFrame:
    """Run the data specialist, persist its full results, and return one row per question.

    ``figures`` is the answer text, ``rest`` is the text to forward to the document specialist, and ``refusal`` is set
    for refused data questions. A data question that also covers other topics is flagged ``in_part``, and only the
    keywords for those topics are forwarded.
    """
    subquestions_expr = (
        "filter(split(query_text, '(?i), and ', 2), half -> half <> query_text)"
    )
    parts = questions.selectExpr(
        "question_id",
        f"posexplode(array(query_text) || {subquestions_expr}) AS (part, query_text)",
    )
    answers = answer_from_data(workspace.spark, source, parts)
    # Use the subquestions only if the full question was refused and at least one of them was answered.
    question_window = "OVER (PARTITION BY question_id)"
    should_split = f"NOT bool_or(answered AND part = 0) {question_window} AND bool_or(answered) {question_window}"
    selected_parts = answers.questions.withColumn("split", expr(should_split)).filter(
        "split = (part > 0)"
    )
    # The SQL text is much larger than a result row, so join it in only after ranking.
    answered_parts = selected_parts.filter("answered")
    part_metadata = answered_parts.select(
        "question_id", "part", "understood_as", "statement", "direction", "answered"
    )
    ranked = answers._replace(questions=part_metadata).in_full("question_id", "part")
    sql_texts = answered_parts.select("statement", "sql_text", "tables").distinct()
    result_rows = balanced_join(
        ranked, sql_texts, ["statement"], keys_like=answers.rows
    )
    output_cols = "question_id part understood_as sql_text tables place group_value measure measure_value".split()
    stored_answers = workspace.replace(
        DATA_ANSWERS_TABLE,
        result_rows.select(output_cols),
        "Every row of the data specialist's answers.",
    )

    value_expr = "coalesce(format_number(measure_value, '#,##0.####'), 'unknown')"
    line_expr = f"trim(group_value || ' ' || measure) || ': ' || {value_expr}"
    row_expr = (
        f"if(place <= {MAX_QUOTED_ROWS}, struct(place, {line_expr} AS text), NULL)"
    )
    truncation_note = f"if(size > {MAX_QUOTED_ROWS}, ' All ' || size || ' rows are in {workspace.stored_name(DATA_ANSWERS_TABLE)}.', '')"
    response_expr = (
        f"understood_as || '. ' || array_join(quoted, '; ') || '.' || {truncation_note}"
    )
    part_responses = (
        stored_answers.groupBy("question_id", "part")
        .agg(
            expr(f"sort_array(collect_list({row_expr})).text AS quoted"),
            F.max("place").alias("size"),
        )
        .join(selected_parts, ["question_id", "part"], "right")
        .withColumn(
            "other_words",
            array_join(extract_keywords(array_join("unknown_words", " ")), " "),
        )
        .withColumn("in_part", expr("about_figures AND contains(other_words, ' ')"))
        .withColumn("quoted", expr("coalesce(quoted, array('No rows'))"))
        .withColumn(
            "text",
            expr(
                f"{response_expr} || ' (Source: SQL tool, ' || array_join(tables, ', ') || ')'"
            ),
        )
    )

    def concat_parts(condition: str, column: str) -> str:
        sorted_texts = f"sort_array(collect_list(struct(part, if({condition}, {column}, NULL) AS text))).text"
        return f"nullif(concat_ws(' ', {sorted_texts}), '')"

    return part_responses.groupBy("question_id").agg(
        expr(f"{concat_parts('answered', 'text')} AS figures"),
        expr(
            f"{concat_parts('NOT answered', 'if(in_part, other_words, query_text)')} AS rest"
        ),
        expr("bool_or(in_part) AS in_part"),
        expr("min(if(about_figures, refusal, NULL)) AS refusal"),
    )


def _span_sql(
    span_id: int,
    parent_id: int | str,
    name: str,
    span_type: str,
    failed: str = "false",
    chunk_ids: str = "NULL",
) -> str:
    return f"cast(struct({span_id}, {parent_id}, '{name}', '{span_type}', NULL, NULL, NULL, {failed}, {chunk_ids}) AS {SPAN_TYPE_DDL})"
