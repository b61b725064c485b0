"""Extractive question answering over the staff documents, quoting the most relevant retrieved sentences.

Nothing is paraphrased, so every statement can be verified against its cited file.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_max,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from storelens.functions.expressions import constant_array, evaluate_once
from storelens.functions.text import normalize_phrases, extract_keywords
from storelens.operators.frames import materialize
from storelens.plans.search.exact import (
    NO_HITS_MESSAGE,
    DISPLAY_COLUMNS,
    search_vectors,
)
from storelens.plans.search.feed import get_live_chunks
from storelens.plans.search.inverted import InvertedIndex, refresh_inverted_index
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

QUOTED_ANSWERS = "quoted_answers"
QUOTED_WORDS, QUOTED_SENTENCES = 100, 16

# Hits scoring at least this fraction of the top score may also contribute sentences without query terms.
MIN_RELATIVE_SCORE = 0.8

# A question counts as answered only if the quotes cover more than this fraction of its query terms.
MIN_COVERAGE_RATIO = 0.5

# Words that are common in questions but carry no information about the topic.
_QUESTION_STOP_WORDS = "allowed describe described explain give mean please say says tell under without work works".split()

NOT_COVERED_MESSAGE = "The retrieved documents do not cover this question."
PARTLY_COVERED_MESSAGE = "The documents speak of only a part of this question."


def with_quotes(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add each question's ``hits``, selected ``quotes``, coverage flag (``cover``) and text with citations (``cited``).

    Quotes are distinct whole sentences totalling at most ``QUOTED_WORDS`` words, ordered by hit and position. Query
    terms are covered first. The remaining word budget goes to the rest of the top hits, which hold the actual answer.
    """
    hit = struct("hit_rank", "chunk_id", _candidate_quotes().alias("quotable"))
    hits_by_question = hits.groupBy("question_id").agg(
        sort_array(collect_list(hit)).alias("hits")
    )
    citation = "' (Source: ' || coalesce(quote.source_file, 'unknown') || ')'"
    cited_quotes = f"transform(quotes, (quote, i) -> quote.sentence || if(quote.hit <=> get(quotes, i + 1).hit, '', {citation}))"
    return (
        questions.join(hits_by_question, "question_id", "left")
        .withColumn("asked", evaluate_once(_query_terms()))
        .withColumn(
            "quotable", evaluate_once(expr("coalesce(flatten(hits.quotable), array())"))
        )
        .withColumn(
            "quotes", evaluate_once(_select_quotes(col("quotable"), col("asked")))
        )
        .selectExpr(
            *questions.columns,
            "hits",
            "quotes",
            f"size(array_intersect(asked, flatten(quotes.terms))) > {MIN_COVERAGE_RATIO} * size(asked) AS cover",
            f"array_join({cited_quotes}, ' ') AS cited",
        )
    )


def answer_from_documents(
    questions: DataFrame, index: InvertedIndex, changes: DataFrame
) -> DataFrame:
    """Return each question's ``answered`` flag, an ``answer_text`` of quotes with citations, and the search hits.

    Keyword search runs first because most questions name a rule or form, which rare terms match better than
    embeddings do. Questions with no keyword hits fall back to vector search.
    """
    keyword_hits = materialize(_retrieve(questions, index))
    unmatched_questions = questions.join(keyword_hits, "question_id", "left_anti")
    vector_hits = search_vectors(
        unmatched_questions, get_live_chunks(changes, "embedding", *DISPLAY_COLUMNS)
    )
    hits = materialize(
        keyword_hits.withColumn("strategy", lit("text")).union(
            vector_hits.selectExpr("*", "'vector'")
        )
    )
    strategies = hits.filter("hit_rank = 1").select("question_id", "strategy")
    queries = questions.select("question_id", "query_text").join(
        strategies, "question_id", "left"
    )
    return with_quotes(queries, hits).selectExpr(
        "question_id",
        "query_text",
        "cover AS answered",
        f"CASE WHEN hits IS NULL THEN '{NO_HITS_MESSAGE}' WHEN cover THEN cited ELSE '{NOT_COVERED_MESSAGE}' END AS answer_text",
        "if(cover, array_distinct(array_compact(quotes.source_file)), array()) AS source_files",
        "coalesce(hits.chunk_id, array()) AS chunk_ids",
        "strategy",
    )


def answer_document_questions(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Answer each evaluation question from its top three retrieved chunks, citing the source documents."""
    index = refresh_inverted_index(spark, source, workspace or Workspace.scratch(spark))
    questions = read_table(spark, source, "eval_questions")
    return answer_from_documents(
        questions, index, read_table(spark, source, "chunk_changes")
    )


def answer_with_quoted_evidence(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Answer each evaluation question with short quotes from a stored index, save the answers, and count matched facts.

    Expected facts are used only after the answers are saved. Quotes with low query term coverage are still
    returned, prefixed with a warning.
    """
    workspace = workspace or Workspace.scratch(spark)
    questions = read_table(spark, source, "eval_questions")
    queries = questions.select("question_id", "query_text")
    response_expr = f"CASE WHEN cited = '' THEN '{NO_HITS_MESSAGE}' WHEN cover THEN cited ELSE '{PARTLY_COVERED_MESSAGE} ' || cited END"
    answers = with_quotes(
        queries, _retrieve(queries, refresh_inverted_index(spark, source, workspace))
    ).selectExpr(
        "question_id",
        f"{response_expr} AS response",
        "quotes.sentence AS quotes",
        "quotes.chunk_id AS chunk_ids",
        "quotes.source_file AS source_files",
    )
    stored = workspace.replace(
        QUOTED_ANSWERS,
        answers,
        "Each question's answer, with its quotes and their sources.",
    )
    expected_facts = questions.select(
        "question_id", normalize_phrases("expected_facts").alias("facts")
    )
    scored = stored.join(expected_facts, "question_id").selectExpr(
        "* EXCEPT (source_files, facts)",
        "size(facts) AS fact_count",
        "size(filter(facts, fact -> exists(quotes, quote -> contains(lower(quote), fact)))) AS found_count",
    )
    full_coverage_rate = (
        scored.filter("fact_count > 0")
        .selectExpr("coalesce(avg(int(found_count = fact_count)), 0)")
        .first()[0]
    )
    log.info(
        "%.1f%% of the answers hold all their expected facts", 100 * full_coverage_rate
    )
    return scored


def _query_terms() -> Column:
    return array_except(
        extract_keywords("query_text"), constant_array(_QUESTION_STOP_WORDS)
    )


def _retrieve(questions: DataFrame, index: InvertedIndex) -> DataFrame:
    return index.search_keywords(
        questions.withColumn("query_text", array_join(_query_terms(), " "))
    )


def _candidate_quotes() -> Column:
    """Split a hit into sentences, each with its source and keywords (``terms``)."""

    def build_quote(sentence: Column, position: Column) -> Column:
        return struct(
            col("hit_rank").alias("hit"),
            position.alias("place"),
            sentence.alias("sentence"),
            "chunk_id",
            "source_file",
            "score",
            regexp_count(sentence, lit(r"\S+")).alias("words"),
            extract_keywords(sentence).alias("terms"),
        )

    # Match from a non-whitespace character to [.?!] followed by whitespace, or to the last non-whitespace character.
    sentence_pattern = r"(?s)(?=\S).*?(?:[.?!](?=\s)|\S(?=\s*+\z))"
    return transform(
        regexp_extract_all(
            expr("coalesce(chunk_to_retrieve, '')"), lit(sentence_pattern), 0
        ),
        build_quote,
    )


def _select_quotes(candidates: Column, query_terms: Column) -> Column:
    """Greedily select sentences by number of uncovered query terms, breaking ties by new terms per word."""

    def select_next(selected: Column, _: Column) -> Column:
        remaining_words = QUOTED_WORDS - aggregate(
            selected["words"], lit(0), lambda acc, x: acc + x
        )

        def score_quote(quote: Column) -> Column:
            new_terms = array_except(quote["terms"], flatten(selected["terms"]))
            coverage_gain = size(array_intersect(new_terms, query_terms))
            is_near_best = quote["score"] >= MIN_RELATIVE_SCORE * candidates[0]["score"]
            adds_context = is_near_best & (size(new_terms) > 0) & (size(selected) > 0)
            sort_key = struct(
                coverage_gain,
                size(new_terms) / quote["words"],
                -quote["hit"],
                quote.alias("quote"),
            )
            return when(
                (quote["words"] <= remaining_words)
                & ((coverage_gain > 0) | adds_context),
                sort_key,
            )

        return array_compact(
            array_append(
                selected, array_max(transform(candidates, score_quote))["quote"]
            )
        )

    return sort_array(
        aggregate(
            F.slice(candidates, 1, QUOTED_SENTENCES),
            F.slice(candidates, 1, 0),
            select_next,
        )
    )
