"""Exact top-k chunk retrieval for each question, using vector or text similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from storelens.functions.text import normalize_phrases, fold_case, preview, tokens
from storelens.functions.vectors import is_valid_vector
from storelens.operators.frames import materialize
from storelens.operators.matching import token_cosine, top_k_matches, vector_cosine
from storelens.plans.search.feed import get_live_chunks
from storelens.sources.tables import Source, read_table

DEFAULT_TOP_K = 3
EMBEDDING_DIM = 64

# Fall back to text search when the top vector search score is below this threshold.
CONFIDENCE_THRESHOLD = 0.7

NO_HITS_MESSAGE = "No matching document chunks were found."

# Columns returned with each hit in addition to chunk_id.
DISPLAY_COLUMNS = ("chunk_to_retrieve", "source_file")


def with_vector_features(
    df: DataFrame, vector_col: str, dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Keep rows with a valid, nonzero vector and rename the vector column to ``features``."""
    return df.filter(is_valid_vector(vector_col, dim)).withColumnRenamed(
        vector_col, "features"
    )


def with_token_features(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("features", tokens(text_col)).drop(text_col)


def search_vectors(
    questions_df: DataFrame, chunks_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` chunks for each valid ``query_vector``, by cosine similarity to ``embedding``."""
    queries_df = with_vector_features(
        questions_df.select("question_id", "query_vector"), "query_vector"
    )
    return top_k_matches(
        queries_df, with_vector_features(chunks_df, "embedding"), vector_cosine, k
    )


def search_by_tokens(
    questions_df: DataFrame, tokenized_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return up to ``k`` chunks sharing tokens with each ``query_text``, by cosine similarity of token counts.

    Stop words are kept, so nearly every chunk shares a token with nearly every question. Joining on tokens would
    shuffle all those pairs; scoring them within each chunk partition avoids that shuffle.
    """
    queries_df = with_token_features(
        questions_df.select("question_id", "query_text"), "query_text"
    )
    return top_k_matches(queries_df, tokenized_df, token_cosine, k).filter("score > 0")


def search_by_text(
    questions_df: DataFrame, chunks_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Tokenize ``chunk_to_embed`` and search the chunks with ``search_by_tokens``."""
    return search_by_tokens(
        questions_df, with_token_features(chunks_df, "chunk_to_embed"), k
    )


def retrieve(
    questions_df: DataFrame,
    changes_df: DataFrame,
    *display_columns: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run vector search on the current chunks, falling back to text search for questions with no confident hit."""
    vector_hits_df = materialize(
        search_vectors(
            questions_df, get_live_chunks(changes_df, "embedding", *display_columns), k
        )
        .selectExpr("*", "max(score) OVER (PARTITION BY question_id) AS confidence")
        .filter(col("confidence") >= CONFIDENCE_THRESHOLD)
        .drop("confidence")
    )
    fallback_questions_df = questions_df.join(
        vector_hits_df, "question_id", "left_anti"
    )
    text_hits_df = search_by_text(
        fallback_questions_df,
        get_live_chunks(changes_df, "chunk_to_embed", *display_columns),
        k,
    )
    return vector_hits_df.withColumn("strategy", lit("vector")).union(
        text_hits_df.withColumn("strategy", lit("text"))
    )


def format_hits(questions_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Format each question's hits as context text for the assistant."""
    formatted_hit = format_string(
        "Result %d | Source: %s | Score: %s\n%s...",
        "hit_rank",
        expr("coalesce(source_file, '')"),
        expr("string(cast(score AS decimal(5, 4)))"),
        preview(expr("coalesce(chunk_to_retrieve, '')")),
    )
    ranked_texts = sort_array(
        collect_list(struct("hit_rank", formatted_hit.alias("text")))
    )["text"]
    return (
        questions_df.select("question_id")
        .join(
            hits_df.groupBy("question_id").agg(ranked_texts.alias("texts")),
            "question_id",
            "left",
        )
        .select(
            "question_id",
            zeroifnull(array_size("texts")).alias("hit_count"),
            coalesce(array_join("texts", "\n\n"), lit(NO_HITS_MESSAGE)).alias(
                "context_text"
            ),
        )
    )


def vector_search_exact(
    spark: SparkSession, source: Source, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the exact ``k`` nearest current chunks for each evaluation question's vector."""
    chunks_df = get_live_chunks(
        read_table(spark, source, "chunk_changes"), "embedding", *DISPLAY_COLUMNS
    )
    return search_vectors(read_table(spark, source, "eval_questions"), chunks_df, k)


def text_search(
    spark: SparkSession, source: Source, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` current chunks for each evaluation question by lexical similarity.

    Scans the change feed once and persists nothing. For repeated queries, ``search_inverted_index`` reads less data.
    """
    chunks_df = get_live_chunks(
        read_table(spark, source, "chunk_changes"), "chunk_to_embed", *DISPLAY_COLUMNS
    )
    return search_by_text(read_table(spark, source, "eval_questions"), chunks_df, k)


def search_with_fallback(
    spark: SparkSession, source: Source, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run vector search for each evaluation question, falling back to text search if the top score is below 0.7."""
    hits_df = retrieve(
        read_table(spark, source, "eval_questions"),
        read_table(spark, source, "chunk_changes"),
        k=k,
    )
    return hits_df.select("question_id", "hit_rank", "strategy", "chunk_id", "score")


def format_search_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Build the assistant's context text for each evaluation question."""
    return format_hits(
        read_table(spark, source, "eval_questions"), vector_search_exact(spark, source)
    )


def retrieval_fact_recall(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each evaluation question's expected facts found in any of its retrieved chunks.

    An answer cannot be grounded in facts that retrieval missed, so this separates retrieval errors from model errors.
    """
    texts = collect_list(fold_case("chunk_to_retrieve")).alias("texts")
    retrieved_df = vector_search_exact(spark, source).groupBy("question_id").agg(texts)
    return (
        read_table(spark, source, "eval_questions")
        .select("question_id", normalize_phrases("expected_facts").alias("facts"))
        .join(retrieved_df, "question_id", "left")
        .selectExpr(
            "question_id",
            "zeroifnull(array_size(texts)) AS hit_count",
            "size(facts) AS fact_count",
            "size(filter(facts, fact -> exists(texts, text -> contains(text, fact)))) AS found_count",
        )
        .selectExpr("*", "try_divide(found_count, fact_count) AS fact_recall")
    )
