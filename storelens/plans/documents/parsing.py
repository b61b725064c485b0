"""Build and query the parsed table: one semi-structured result per file, from the built-in or an external parser."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    get_json_object,
    transform,
    variant_get,
    when,
)
from pyspark.sql.types import VariantType

from storelens.functions import variants
from storelens.functions.pdf import parse_pdf
from storelens.plans.documents.uploads import copy_pdfs_to_volume
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

PARSED_TABLE = "parsed_docs"


def parse_ok(result: Column | str = "parsed_content") -> Column:
    """Return whether parsing succeeded, which requires ``error_status`` to be present and JSON null."""
    return variants.is_json_null(result, "$.error_status")


def elements(result: Column | str = "parsed_content") -> Column:
    return variants.get_array(result, "$.document.elements")


def document_text(result: Column | str = "parsed_content") -> Column:
    """Join the text of all elements with newlines, skipping elements without text, such as figures."""
    return array_join(
        transform(
            elements(result), lambda element: variants.get_string(element, "$.content")
        ),
        "\n",
    )


def filter_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return successfully parsed rows, converting ``parsed_content`` to a variant if it was stored as JSON text."""
    if not isinstance(parsed_df.schema["parsed_content"].dataType, VariantType):
        parsed_df = variants.with_parsed_json(
            parsed_df, "parsed_content", "parsed_content"
        )
    return parsed_df.filter(parse_ok())


def store_parsed_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Parse binary files into the parsed table. Files that fail to parse are kept, with their error message."""
    parsed_df = files.select(
        "file_name", "content", parse_pdf("content").alias("parsed_content")
    )
    stored_df = workspace.replace(
        PARSED_TABLE,
        parsed_df,
        "One row per file: its bytes and the result of parsing them.",
    )
    log.info(
        "Parsed %d files into %s", stored_df.count(), workspace.table(PARSED_TABLE)
    )
    return stored_df


def parse_pdf_files(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Parse the volume's PDF files into the parsed table, and return each file's status and text."""
    workspace = workspace or Workspace.scratch(spark)
    return store_parsed_files(
        workspace,
        copy_pdfs_to_volume(workspace, read_table(spark, source, "doc_files")),
    ).select(
        "file_name",
        parse_ok().alias("parse_ok"),
        variant_get("parsed_content", "$.metadata.page_count", "int").alias(
            "page_count"
        ),
        document_text().alias("document_text"),
        variants.get_as_text("parsed_content", "$.error_status").alias("error_status"),
    )


def parse_status_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the schema version and status of each parse result. Invalid JSON counts as a failure."""
    parsed_df = read_table(spark, source, "parsed_docs").selectExpr(
        "file_name", "string(parsed_content) AS json"
    )
    # Read the version from the JSON text, since a variant would normalize the number 2.0 to 2.
    version = when(
        variants.is_object("result"),
        get_json_object("json", "$.metadata.schema_version"),
    )
    return variants.with_parsed_json(parsed_df, "result", "json").select(
        "file_name",
        version.alias("schema_version"),
        parse_ok("result").alias("parse_ok"),
    )
