"""The text of plain, uncompressed PDF files, in built-in expressions only.

Such a file has one ``stream`` per page and one ``(text) Tj`` line per line of text. In the patterns,
``(?d)`` makes the line feed the only line end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    contains,
    decode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    to_variant_object,
    transform,
    when,
)

SCHEMA_VERSION = "2.0"


def get_pdf_error(content: str) -> Column:
    """Why these bytes cannot be parsed, or null if they can."""
    data = col(content)
    return (
        when(length(data) == 0, "the file is empty")
        .when(~startswith(data, lit(b"%PDF-")), "not a PDF file")
        .when(~contains(data, lit(b"%%EOF")), "the file is cut off")
        .when(contains(data, lit(b"/Encrypt")), "the file is encrypted")
    )


def parse_pdf(content: str) -> Column:
    """The parse result as a variant, shaped like the outside parser's, with one element per page of text.

    ``error_status`` is JSON null after a good parse. A broken file gives a result too, never an error.
    """
    error = get_pdf_error(content)
    pieces = when(
        error.isNull(), split(decode(content, "ISO-8859-1"), r"(?md)^stream$")
    )
    pages = transform(
        pieces,
        lambda piece, index: struct(
            regexp_extract_all(piece, lit(r"(?md)^\((.*)\) Tj$"), 1).alias("lines"),
            greatest(index - 1, lit(0)).alias("page_id"),
        ),
    )
    elements = transform(
        F.filter(pages, lambda page: size(page["lines"]) > 0),
        lambda page, index: struct(
            index.alias("id"),
            lit("text").alias("type"),
            regexp_replace(array_join(page["lines"], "\n"), r"(?d)\\(.)", "$1").alias(
                "content"
            ),
            page["page_id"].alias("page_id"),
        ),
    )
    metadata = struct(
        lit(SCHEMA_VERSION).alias("schema_version"),
        (array_size(pieces) - 1).alias("page_count"),
    )
    document = struct(elements.alias("elements"))
    return to_variant_object(
        struct(
            document.alias("document"),
            error.alias("error_status"),
            metadata.alias("metadata"),
        )
    )
