"""Answer free-text business questions from the star schema, refusing any that cannot be answered in full.

Each question is translated into one SQL statement, which is executed and returned with its results for verification.
Questions are parsed on the executors. The driver collects only the distinct query templates (``shape``) and runs each
once. When many templates join the same fact and parent tables, they share that join and use bitmaps for distinct counts.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnotnull,
    lit,
    md5,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.functions.money import to_micro_units
from storelens.operators.frames import (
    run_concurrently,
    materialize,
    create_local_df,
    union_all,
)
from storelens.operators.joins import balanced_join
from storelens.operators.running import (
    assign_range_slices,
    with_row_index,
    with_running_max,
)
from storelens.operators.scratch import Scratch
from storelens.plans.assistant.intents import answerable, interpret, is_follow_up
from storelens.plans.assistant.joined_facts import (
    JOINED_FACTS_VIEW,
    JoinedFacts,
    rewrite_with_joined_facts,
    materialize_shared_joins,
)
from storelens.plans.assistant.lexicon import with_mentions
from storelens.plans.assistant.mentions import Mentions, UnanswerableQuestionError
from storelens.plans.assistant.statements import build_parameter_columns
from storelens.sources.tables import Source, read_table

log = logging.getLogger(__name__)

BENCHMARK_QUESTIONS = {
    1: "Sales of nails",
    2: "Online revenue and units in March 2024 by category, tier and payment method",
    3: "What percentage of sales comes from Gold customers?",
    4: "List organic products needing reorder in Express stores",
    5: "Average order total in 2023 and 2024, by year",
    6: "Average store size by state",
    7: "Orders by status",
}

BENCHMARK_CONVERSATIONS = {
    1: (
        "Revenue in Q1 2024",
        "By category, except Nails",
        "And last month?",
        "Group online vs in-store instead",
        "Same in units, February-April 2023",
    ),
    2: (
        "Which stores need the most inventory reorders?",
        "Only products with rating >= 4",
        "New question: list organic products",
    ),
    3: ("And last month?",),
}
# Reference date for resolving relative dates in the benchmark conversations.
BENCHMARK_DATE = date(2025, 1, 15)

# Approximate number of statements per run of a template, which bounds the broadcast size.
_STATEMENTS_PER_RUN = 10_000
# Number of runs whose templates the driver holds at a time to find shared joins.
_RUNS_PER_JOIN = 4096
_RUNS_PER_PLAN, _PLANS_AT_ONCE = 4, 16
_PARSED_QUESTION_SCHEMA = """understood_as string, sql_text string, direction int, refusal string,
    shape string, bitmap_shape string, tables array<string>, types array<string>, parameters array<string>"""
_ROWS = "statement string, group_value string, measure string, measure_value double"


class Answers(NamedTuple):
    """One row per question (``questions``) and all statement results (``rows``), with ``statement`` as the join key."""

    questions: DataFrame
    rows: DataFrame

    def in_full(self, *key: str) -> DataFrame:
        """Return one row per question, group and measure, ranked from 1 in ``place``; refusals get one null result."""
        joined = balanced_join(
            self.rows, self.questions, ["statement"], many_to_many=True
        )
        sort_key = expr(
            "coalesce(amount * direction, if(direction = 0, 0, double('inf')))"
        )
        joined = joined.withColumn(
            "amount", to_micro_units("measure_value")
        ).withColumn("ranking", sort_key)
        group_cols = [*key, "measure"]
        order_cols = ["ranking", "group_value"]
        ranked = with_row_index(
            assign_range_slices(joined, [*group_cols, *order_cols]),
            "place",
            group_cols,
            order_cols,
        )
        refused = self.questions.where("NOT answered")
        return ranked.withColumn("place", col("place") + 1).unionByName(
            refused, allowMissingColumns=True
        )

    def unranked(self, *key: str) -> DataFrame:
        """Like ``in_full``, but without ranks. Logs each refusal, so it is intended for small, fixed question sets."""
        refused = self.questions.where("NOT answered")
        for text, reason in refused.select("query_text", "refusal").toLocalIterator():
            log.warning("Refused %r: %s", text, reason)
        results = balanced_join(self.rows, self.questions, ["statement"]).unionByName(
            refused, allowMissingColumns=True
        )
        return results.select(
            *key, "answered", "group_value", "measure", "measure_value", "sql_text"
        )


class _StarSchema(NamedTuple):
    """The source of the star schema tables and their materialized joins."""

    source: Source
    joins: Sequence[JoinedFacts]


def answer_from_data(
    spark: SparkSession, source: Source, questions: DataFrame, today: date | None = None
) -> Answers:
    """Parse each ``query_text`` independently and execute its SQL. ``today`` defaults to the current UTC date.

    Adds ``answered`` and either ``understood_as``, ``sql_text`` and the ``tables`` read, or a ``refusal``.
    ``about_figures`` flags questions that ask for a measure by a dimension, whether or not parsing succeeded, and
    ``unknown_words`` lists the out-of-vocabulary words.
    """
    keyed_questions, text_mentions = _extract_question_mentions(
        spark, source, questions
    )
    has_group_by = "contains(array_join(mentions.kind, ' '), 'by dimension')"
    annotated = text_mentions.selectExpr(
        "*",
        f"array_contains(mentions.kind, 'measure') AND {has_group_by} AS about_figures",
        "filter(mentions, mention -> mention.kind = 'unknown').phrase AS unknown_words",
    )
    parsed = materialize(_read(annotated, ["wording"], today, named=True))
    return _execute_statements(
        spark,
        source,
        balanced_join(keyed_questions, parsed, ["wording"]).drop("wording"),
    )


def answer_conversations(
    spark: SparkSession, source: Source, turns: DataFrame, today: date | None = None
) -> Answers:
    """Like ``answer_from_data`` for ``(conversation_id, turn, query_text)``; a follow-up modifies the previous turn.

    Each standalone question starts a new thread. Threads are parsed independently, so a long conversation is spread
    across tasks. A follow-up is refused if the previous turn was refused or does not exist. Products and stores are
    identified by id.
    """
    keyed_turns, text_mentions = _extract_question_mentions(spark, source, turns)
    follow_up_udf = arrow_udf(
        lambda batch: pa.array([is_follow_up(Mentions(m)) for m in batch.to_pylist()]),
        "boolean",
    )
    flagged = balanced_join(
        keyed_turns,
        materialize(text_mentions.withColumn("follows", follow_up_udf("mentions"))),
        ["wording"],
    )
    flagged = flagged.selectExpr(
        "*", "struct(conversation_id) AS talk", "if(follows, NULL, turn) AS opening"
    )
    order_cols = ["turn", "follows", "wording"]
    threads = with_running_max(
        assign_range_slices(flagged, ["talk", *order_cols]),
        "thread",
        "opening",
        ["talk"],
        order_cols,
    )
    sorted_turns = threads.repartition("talk", "thread").sortWithinPartitions(
        "talk", "thread", *order_cols
    )
    parsed = _read(sorted_turns, ["talk", "thread"], today, named=False)
    return _execute_statements(
        spark, source, parsed.drop("talk", "thread", "opening", "follows", "wording")
    )


def answer_data_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Translate each evaluation question into SQL and return the SQL with all its results, or the refusal reason."""
    questions = read_table(spark, source, "eval_questions").select(
        "question_id", "query_text"
    )
    output_cols = "answered refusal understood_as sql_text place group_value measure measure_value".split()
    return (
        answer_from_data(spark, source, questions)
        .in_full("question_id")
        .select(*questions.columns, *output_cols)
    )


def answer_filtered_questions(
    spark: SparkSession,
    source: Source,
    questions: Mapping[int, str] = BENCHMARK_QUESTIONS,
) -> DataFrame:
    """Answer questions with value or month filters, percentages, lists or column synonyms; refusals are logged."""
    questions_df = create_local_df(
        spark, questions.items(), "request_id int, query_text string"
    )
    return answer_from_data(spark, source, questions_df).unranked("request_id")


def answer_data_conversations(
    spark: SparkSession,
    source: Source,
    conversations: Mapping[int, Sequence[str]] = BENCHMARK_CONVERSATIONS,
    today: date = BENCHMARK_DATE,
) -> DataFrame:
    """Answer conversations whose follow-ups change the previous turn's period, grouping, exclusions or comparisons."""
    rows = [
        (conversation_id, *turn)
        for conversation_id, texts in conversations.items()
        for turn in enumerate(texts, start=1)
    ]
    turns = create_local_df(
        spark, rows, "conversation_id int, turn int, query_text string"
    )
    return answer_conversations(spark, source, turns, today).unranked(
        "conversation_id", "turn"
    )


def _extract_question_mentions(
    spark: SparkSession, source: Source, questions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the questions keyed by a hash of their text (``wording``), and the ``mentions`` of each distinct text."""
    keyed_questions = questions.withColumn(
        "wording", md5(expr("coalesce(query_text, '')"))
    )
    distinct_texts = keyed_questions.groupBy("wording").agg(
        F.max("query_text").alias("query_text")
    )
    return keyed_questions, with_mentions(spark, source, distinct_texts).drop(
        "query_text"
    )


def _read(
    turns: DataFrame, thread_cols: Sequence[str], today: date | None, named: bool
) -> DataFrame:
    """Replace ``mentions`` with the parsed question columns. Each thread's turns must be contiguous and sorted."""
    today, parsed_schema = today or datetime.now(UTC).date(), StructType.fromDDL(
        _PARSED_QUESTION_SCHEMA
    )
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = request = None
        for batch in batches:
            parsed_rows = []
            for key, mentions in zip(
                batch.select(thread_cols).to_pylist(), batch["mentions"].to_pylist()
            ):
                question = Mentions(mentions)
                previous_request = (
                    request if key == current_key and is_follow_up(question) else None
                )
                current_key = key
                try:
                    request = interpret(question, today, previous_request)
                    resolved = answerable(request, named)
                except UnanswerableQuestionError as exc:
                    # A turn with only pleasantries leaves the conversation context unchanged.
                    request = None if Mentions(mentions).open else previous_request
                    parsed_rows.append({"refusal": str(exc)})
                else:
                    statement = resolved.statement()
                    description = {
                        "understood_as": resolved.summary(),
                        "sql_text": statement.text(),
                    }
                    parsed_rows.append(
                        description
                        | {"direction": resolved.direction}
                        | statement._asdict()
                    )
            passthrough = batch.drop_columns("mentions")
            parsed = pa.RecordBatch.from_pylist(parsed_rows, arrow_schema)
            yield pa.record_batch(
                passthrough.columns + parsed.columns,
                passthrough.column_names + parsed.column_names,
            )

    return turns.mapInArrow(
        parse_batches,
        StructType([*turns.drop("mentions").schema, *parsed_schema]).toNullable(),
    )


def _execute_statements(
    spark: SparkSession, source: Source, readings: DataFrame
) -> Answers:
    questions = materialize(
        readings.withColumns(
            {"answered": isnotnull("sql_text"), "statement": md5("sql_text")}
        )
    )
    columns = [
        "statement",
        "sql_text",
        "shape",
        "bitmap_shape",
        "tables",
        "types",
        "parameters",
    ]
    statements = materialize(questions.where("answered").select(columns).distinct())
    by_template = statements.groupBy("shape", "bitmap_shape", "tables", "types")
    templates = by_template.agg(
        F.count("*").alias("size"), F.min("sql_text").alias("text")
    )
    buckets = (
        (template, bucket)
        for template in templates.toLocalIterator()
        for bucket in range(math.ceil(template.size / _STATEMENTS_PER_RUN))
    )
    results = [create_local_df(spark, [], _ROWS)]
    for batch in batched(buckets, _RUNS_PER_JOIN):
        with Scratch(spark) as scratch:
            star = _StarSchema(
                source,
                materialize_shared_joins(
                    spark, source, [template for template, _ in batch], scratch
                ),
            )
            runs = (
                _run(spark, star, statements, template, bucket)
                for template, bucket in batch
            )
            for plans in batched(
                map(union_all, batched(runs, _RUNS_PER_PLAN)), _PLANS_AT_ONCE
            ):
                results += run_concurrently(
                    spark, [partial(materialize, plan) for plan in plans]
                )
    return Answers(
        questions.drop("shape", "bitmap_shape", "types", "parameters"),
        union_all(results),
    )


def _run(
    spark: SparkSession, star: _StarSchema, statements: DataFrame, shape: Row, part: int
) -> DataFrame:
    """Run one hash bucket of a template's statements, using CTEs to bind unqualified table names to source tables."""
    tables = {name: read_table(spark, star.source, name) for name in shape.tables}
    if shape.size == 1:
        query = shape.text
        statement_id = md5(lit(shape.text))
    else:
        in_bucket = (
            pmod(
                xxhash64("statement"), lit(math.ceil(shape.size / _STATEMENTS_PER_RUN))
            )
            == part
        )
        param_cols = build_parameter_columns(
            (f"parameters[{i}]" for i in count()), shape.types
        )
        params_df = statements.where((col("shape") == shape.shape) & in_bucket).select(
            "statement", "parameters"
        )
        tables["asked"] = materialize(params_df).selectExpr("statement", *param_cols)
        query = f"WITH {shape.shape} SELECT * FROM answer"
        statement_id = col("statement")
    for shared_join in star.joins:
        if shared_join.serves(shape.tables):
            query = rewrite_with_joined_facts(
                query.replace(shape.shape, shape.bitmap_shape), shape.tables
            )
            tables[JOINED_FACTS_VIEW] = shared_join.inner_join(shape.tables)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    results = spark.sql(f"WITH {ctes} SELECT * FROM ({query})", **tables)
    return results.select(
        statement_id.alias("statement"), "group_value", "measure", "measure_value"
    )
