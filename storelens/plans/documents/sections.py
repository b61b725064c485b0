"""Section-based chunking: build one chunk per document section from layout elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def chunk_by_section(elements: DataFrame) -> DataFrame:
    """Split the layout elements of each file (``file_id``, ``file_name``) into chunks at headings.

    A heading is a run of text in one font size larger than the body's, and its section may span columns and pages.
    Text before the first heading has a null heading. Small print and figures are excluded, and sections without body
    text produce no chunk.
    """
    reading_order_window = (
        "OVER (PARTITION BY file_id ORDER BY page_id, element_position)"
    )
    # Strip the cell delimiters from unruled tables, since they are not part of the page's text.
    element_text = r"""CASE WHEN cells IS NOT NULL THEN array_join(array_remove(flatten(cells), ''), ' ')
                     WHEN element_type = 'table' THEN regexp_replace(content, ' [|] |\n', ' ') ELSE content END"""

    def collect_sorted_elements(condition: str) -> str:
        return f"sort_array(collect_list(if({condition}, struct(page_id, element_position, words, cells), NULL)))"

    return (
        elements.filter("emphasis >= 0 AND element_type <> 'figure'")
        .selectExpr(
            "*",
            f"{element_text} AS words",
            f"emphasis > 0 AND NOT type_size <=> lag(type_size) {reading_order_window} AS opens",
        )
        .selectExpr("*", f"count_if(opens) {reading_order_window} AS section")
        .groupBy("file_id", "file_name", "section")
        .agg(
            expr(f"{collect_sorted_elements('emphasis > 0')} AS titles"),
            expr(f"{collect_sorted_elements('emphasis = 0')} AS body"),
        )
        .selectExpr("*", "filter(body, element -> element.words <> '') AS worded")
        .filter("size(worded) > 0")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY file_id ORDER BY section) - 1 AS chunk_position",
            "nullif(array_join(titles.words, ' '), '') AS heading",
            "array_join(worded.words, ' ') AS chunk_to_retrieve",
        )
        .selectExpr(
            "file_id",
            "chunk_position",
            "file_id || '#' || chunk_position AS chunk_id",
            "file_name AS source_file",
            "heading",
            "worded[0].page_id + 1 AS first_page",
            "chunk_to_retrieve",
            "transform(flatten(array_compact(body.cells)), row -> array_join(row, '|')) AS table_rows",
            "concat_ws(chr(10), file_name, heading, chunk_to_retrieve) AS chunk_to_embed",
        )
    )
