"""Parse web pages into the common document format used by the chunking jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, variant_get

from storelens.functions import variants
from storelens.functions.expressions import evaluate_once
from storelens.functions.html import parse_html
from storelens.plans.documents.chunking import chunk_documents, store_chunks
from storelens.plans.documents.parsing import PARSED_TABLE, parse_ok
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

_ELEMENTS_SCHEMA = "array<struct<type: string, content: string>>"


def store_parsed_pages(workspace: Workspace, pages: DataFrame) -> DataFrame:
    """Parse ``(page_id, url, html)`` rows into the parsed table without a shuffle. Pages that fail to parse are kept.

    ``file_name`` is derived from the page ID because URLs can be duplicated or null.
    """
    parsed_df = pages.select(
        "page_id",
        "url",
        expr("page_id || '.html' AS file_name"),
        col("html").cast("binary").alias("content"),
        parse_html("html").alias("parsed_content"),
    )
    observation = Observation()
    observed_df = parsed_df.observe(
        observation,
        count_if(parse_ok()).alias("good"),
        count_if(~parse_ok()).alias("failed"),
    )
    stored_df = workspace.replace(
        PARSED_TABLE,
        observed_df,
        "One row per page: its markup and the result of parsing it.",
    )
    log.info("Parsed %(good)d pages; %(failed)d failed", observation.get)
    return stored_df


def parse_html_pages(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Parse the web pages into the parsed table, and return each page's status and typed text elements."""
    stored_df = store_parsed_pages(
        workspace or Workspace.scratch(spark), read_table(spark, source, "pages")
    )
    elements = evaluate_once(
        variant_get("parsed_content", "$.document.elements", _ELEMENTS_SCHEMA)
    )
    return stored_df.withColumn("elements", elements).select(
        "page_id",
        "url",
        parse_ok().alias("parse_ok"),
        col("elements.type").alias("element_types"),
        col("elements.content").alias("element_texts"),
        variants.get_as_text("parsed_content", "$.error_status").alias("error_status"),
    )


def parse_and_chunk_pages(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Run the web page pipeline: parse HTML into the parsed table, then write a keyed chunk table for indexing."""
    workspace = workspace or Workspace.scratch(spark)
    return store_chunks(
        workspace,
        chunk_documents(
            store_parsed_pages(workspace, read_table(spark, source, "pages"))
        ),
    )
