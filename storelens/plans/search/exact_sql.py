"""DuckDB reference queries for exact retrieval that score every pair, used to cross-check the Spark jobs."""

from storelens.plans.search.feed_sql import LIVE_CHUNKS


def build_token_counts_sql(table: str, key_col: str, text_col: str) -> str:
    return rf"""(
        SELECT {key_col}, token, count(*) AS n
        FROM (SELECT {key_col}, unnest(regexp_extract_all(lower({text_col}), '[\p{{L}}\p{{N}}]+')) AS token FROM {table})
        GROUP BY ALL
    )"""


def build_top_three_sql(scores_sql: str, chunks_sql: str) -> str:
    return f"""
    WITH chunks AS {chunks_sql}
    SELECT question_id, hit_rank, chunk_id, chunk_to_retrieve, source_file, score
    FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, chunk_id)::INT AS hit_rank
        FROM ({scores_sql})
    ) JOIN chunks USING (chunk_id)
    WHERE hit_rank <= 3
    """


def build_text_search_sql(chunks_sql: str) -> str:
    scores_sql = f"""
    SELECT question_id, chunk_id, sum(q.n * c.n) / any_value(q.norm * c.norm) AS score
    FROM (
        SELECT *, sqrt(sum(n * n) OVER (PARTITION BY question_id)) AS norm
        FROM {build_token_counts_sql("eval_questions", "question_id", "query_text")}
    ) AS q JOIN (
        SELECT *, sqrt(sum(n * n) OVER (PARTITION BY chunk_id)) AS norm
        FROM {build_token_counts_sql("chunks", "chunk_id", "chunk_to_embed")}
    ) AS c USING (token)
    GROUP BY ALL
    """
    return build_top_three_sql(scores_sql, chunks_sql)


def _build_valid_vectors_sql(table: str, key_col: str, vector_col: str) -> str:
    return f"""(
        SELECT {key_col}, {vector_col}::DOUBLE[] AS {vector_col} FROM {table}
        WHERE len({vector_col}) = 64 AND list_count({vector_col}) = 64 AND len([x FOR x IN {vector_col} IF x <> 0]) > 0
    )"""


EXPECTED_FACTS_EXPR = "coalesce(list_distinct([lower(fact) FOR fact IN expected_facts IF fact <> '']), [])"

VECTOR_SEARCH_EXACT = build_top_three_sql(
    f"""
    SELECT question_id, chunk_id, list_cosine_similarity(query_vector, embedding) AS score
    FROM {_build_valid_vectors_sql("eval_questions", "question_id", "query_vector")}, {_build_valid_vectors_sql("chunks", "chunk_id", "embedding")}
    """,
    LIVE_CHUNKS,
)

TEXT_SEARCH = build_text_search_sql(LIVE_CHUNKS)

SEARCH_WITH_FALLBACK = f"""
WITH confident AS (
    SELECT * FROM ({VECTOR_SEARCH_EXACT}) QUALIFY max(score) OVER (PARTITION BY question_id) >= 0.7
)
SELECT question_id, hit_rank, 'vector' AS strategy, chunk_id, score FROM confident
UNION ALL
SELECT question_id, hit_rank, 'text', chunk_id, score FROM ({TEXT_SEARCH}) ANTI JOIN confident USING (question_id)
"""

FORMAT_SEARCH_HITS = f"""
SELECT question_id, count(hit_rank)::INT AS hit_count,
       coalesce(string_agg(
           'Result ' || hit_rank || ' | Source: ' || coalesce(source_file, '') || ' | Score: ' || score::DECIMAL(5, 4)
               || chr(10) || left(coalesce(chunk_to_retrieve, ''), 200) || '...',
           chr(10) || chr(10) ORDER BY hit_rank
       ), 'No matching document chunks were found.') AS context_text
FROM eval_questions LEFT JOIN ({VECTOR_SEARCH_EXACT}) USING (question_id) GROUP BY question_id
"""

RETRIEVAL_FACT_RECALL = f"""
WITH hits AS ({VECTOR_SEARCH_EXACT}), facts AS (SELECT question_id, unnest({EXPECTED_FACTS_EXPR}) AS fact FROM eval_questions)
SELECT question_id, count(DISTINCT hit_rank)::INT AS hit_count, count(DISTINCT fact)::INT AS fact_count,
       (count(DISTINCT fact) FILTER (contains(lower(chunk_to_retrieve), fact)))::INT AS found_count,
       found_count / nullif(fact_count, 0) AS fact_recall
FROM eval_questions LEFT JOIN hits USING (question_id) LEFT JOIN facts USING (question_id) GROUP BY question_id
"""
