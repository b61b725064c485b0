"""Chunk documents at topic boundaries instead of at a fixed word count.

Based on TextTiling (Hearst, 1997): a topic ends where the sentences before and after a gap have unusually low
lexical cohesion. Every window partition lies within one document, which was a single input row to begin with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    transform,
    when,
)

from storelens.functions import variants
from storelens.functions.text import split_sentences, extract_keywords, words
from storelens.plans.documents.chunking import store_chunks
from storelens.plans.documents.parsing import elements, filter_valid_documents
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

_HEADING_TYPES = ("title", "section_header")

# Number of sentences compared on each side of a gap.
_BLOCK_SIZE = 4
# A gap is a topic boundary if its cohesion is a local minimum below this fraction of the document's mean.
_VALLEY_THRESHOLD = 0.7

_DOCUMENT_WINDOW = "PARTITION BY file_name"
_ORDERED_DOCUMENT_WINDOW = f"{_DOCUMENT_WINDOW} ORDER BY place"


def chunk_by_topic(parsed_df: DataFrame, target_words: int = 160) -> DataFrame:
    """Split documents at headings, around tables and at topic boundaries.

    A topic longer than ``target_words`` is split evenly at sentence boundaries. Every word belongs to
    exactly one chunk. The text to embed is prefixed with the file name, title and section heading, so a chunk can be
    retrieved without its surrounding context.
    """
    topic_window = f"{_DOCUMENT_WINDOW}, subject"
    header = "concat_ws(' > ', array_distinct(array(file_name, opening.title, opening.heading)))"
    return (
        _assign_topics(
            _split_sentences(filter_valid_documents(parsed_df), target_words)
        )
        .selectExpr(
            "*",
            f"sum(word_count) OVER ({topic_window} ORDER BY place) - word_count AS words_before",
            f"sum(word_count) OVER ({topic_window}) AS subject_words",
        )
        .withColumn(
            "part",
            expr(
                f"words_before * ceil(subject_words / {target_words:d}) div subject_words"
            ),
        )
        .groupBy("file_name", "subject", "part")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, sentence, page_id, title, heading))) AS parts"
            )
        )
        .selectExpr(
            "file_name",
            "parts[0] AS opening",
            "array_join(parts.sentence, ' ') AS chunk",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({_DOCUMENT_WINDOW} ORDER BY opening.place) - 1 AS chunk_position",
        )
        .selectExpr(
            "file_name || '#' || chunk_position AS chunk_id",
            "chunk_position",
            "chunk AS chunk_to_retrieve",
            f"{header} || chr(10) || chunk AS chunk_to_embed",
            "file_name AS source_file",
            "opening.page_id",
        )
    )


def chunk_documents_by_meaning(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Split parsed documents at topic boundaries, add context to each chunk, and write the chunk table."""
    chunks = chunk_by_topic(read_table(spark, source, "parsed_docs"))
    return store_chunks(workspace or Workspace.scratch(spark), chunks)


def _split_sentences(documents: DataFrame, max_words: int) -> DataFrame:
    """Return one row per sentence, heading or table, splitting any longer than ``max_words`` into several rows."""
    text = col("text")
    segments = when(col("type").isin("table", *_HEADING_TYPES), array(text)).otherwise(
        split_sentences(text)
    )
    fragment_pattern = lit(rf"\S++(?:\s++\S++){{0,{max_words - 1}}}+")
    fragments = flatten(
        transform(
            segments, lambda segment: regexp_extract_all(segment, fragment_pattern, 0)
        )
    )
    return (
        documents.select(
            "file_name", posexplode(elements()).alias("element_number", "element")
        )
        .select(
            "file_name",
            "element_number",
            coalesce(variants.get_as_text("element", "$.type"), lit("text")).alias(
                "type"
            ),
            variants.get_integer("element", "$.page_id").alias("page_id"),
            variants.get_string("element", "$.content").alias("text"),
        )
        .repartition("file_name")
        .select("*", posexplode(fragments).alias("sentence_number", "sentence"))
        .select(
            "file_name",
            expr("shiftleft(bigint(element_number), 32) + sentence_number AS place"),
            "type",
            "page_id",
            "sentence",
            size(words("sentence")).alias("word_count"),
            extract_keywords("sentence").alias("terms"),
        )
    )


def _assign_topics(sentences: DataFrame) -> DataFrame:
    """Number the topics in each document, and forward-fill the title and heading onto each sentence."""

    def build_window(start: int, end: int) -> str:
        return f"OVER ({_ORDERED_DOCUMENT_WINDOW} ROWS BETWEEN {start} FOLLOWING AND {end} FOLLOWING)"

    preceding_window = build_window(-_BLOCK_SIZE, -1)
    following_window = build_window(0, _BLOCK_SIZE - 1)
    cosine_similarity = "try_divide(size(array_intersect(earlier, later)), sqrt(size(earlier)) * sqrt(size(later)))"
    is_valley = f"""cohesion < {_VALLEY_THRESHOLD} * avg(cohesion) OVER ({_DOCUMENT_WINDOW})
                 AND cohesion < coalesce(min(cohesion) {preceding_window}, 1) AND cohesion <= min(cohesion) {following_window}"""
    previous_type = f"lag(type) OVER ({_ORDERED_DOCUMENT_WINDOW})"
    return (
        sentences.selectExpr(
            "* EXCEPT (terms)",
            f"array_distinct(flatten(collect_list(terms) {preceding_window})) AS earlier",
            f"array_distinct(flatten(collect_list(terms) {following_window})) AS later",
            f"count(*) {build_window(-_BLOCK_SIZE, _BLOCK_SIZE - 1)} = {2 * _BLOCK_SIZE} AS inside",
        )
        .selectExpr(
            "* EXCEPT (earlier, later)",
            f"if(inside, {cosine_similarity}, NULL) AS cohesion",
        )
        .selectExpr(
            "*",
            f"""{previous_type} NOT IN {_HEADING_TYPES}
                AND (type IN {_HEADING_TYPES} OR 'table' IN (type, {previous_type}) OR {is_valley}) AS opens""",
        )
        .selectExpr(
            "*",
            f"count_if(opens) OVER ({_ORDERED_DOCUMENT_WINDOW}) AS subject",
            f"last(if(type = 'title', sentence, NULL), true) OVER ({_ORDERED_DOCUMENT_WINDOW}) AS title",
            f"last(if(type IN {_HEADING_TYPES}, sentence, NULL), true) OVER ({_ORDERED_DOCUMENT_WINDOW}) AS heading",
        )
    )
