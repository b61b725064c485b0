"""PDF layout analysis: detect titles, paragraphs, tables and figures from the position and size of marks.

Supports single-column pages and two-column pages split at the center. No OCR is performed: a scanned page is reported
as a figure with ``needs_ocr`` set. Every window partition lies within one file, which was a single input row to begin
with, so the marks are shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, expr

from storelens.functions.expressions import evaluate_once
from storelens.functions.pdf import get_pdf_error
from storelens.plans.documents.drawing import extract_marks, extract_page_streams
from storelens.plans.documents.uploads import get_latest_pdfs_by_metadata
from storelens.session import compute_task_count
from storelens.sources.tables import Source, read_table

UNREADABLE_PAGE_MESSAGE = "a page is damaged or has an unknown filter"

# Paragraph break thresholds, relative to the usual line gap and the mean line length. A paragraph ends before a wide
# gap, or after a short line that ends a sentence.
_PARAGRAPH_GAP, _SHORT_LINE = 1.4, 0.85

# Minimum and maximum input file bytes per task. Each task sorts its marks about a dozen times, so it needs far more
# memory than the shuffle size that Spark would use to size it.
_TASK_BYTES = 64 * 2**10, 2 * 2**20


def extract_page_elements(files: DataFrame) -> DataFrame:
    """Extract typed layout elements from PDF files, in reading order per page.

    ``files`` must have its key as the first column, and a ``content`` column. ``emphasis`` is 1, 0 or -1 for a font
    size larger than, equal to or smaller than the file's body size (the size with the most characters). Ruled tables
    list their ``cells`` by row. A file that cannot be parsed yields one 'error' element, whose content is the reason.
    """
    key_col = files.columns[0]
    page_error = f"""CASE WHEN size(pages) = 0 THEN 'no readable page'
                     WHEN exists(pages, page -> page.stream IS NULL) THEN '{UNREADABLE_PAGE_MESSAGE}' END"""
    pages = (
        files.withColumns(
            {
                "file": col(key_col),
                "error": get_pdf_error("content"),
                "pages": extract_page_streams("content"),
            }
        )
        .withColumn("error", expr(f"coalesce(error, {page_error})"))
        .selectExpr(
            "file",
            "error",
            "posexplode_outer(if(error IS NULL, pages, NULL)) AS (page_id, page)",
        )
        .select("file", "error", "page_id", "page.*")
    )
    operators_df = extract_marks(pages).withColumn("mark", evaluate_once(col("mark")))
    marks = operators_df.filter("error IS NOT NULL OR mark IS NOT NULL").selectExpr(
        "* EXCEPT (mark)", "mark.*"
    )
    total_bytes = files.selectExpr("coalesce(sum(length(content)), 0)").first()[0]
    partitioned_df = marks.repartition(
        compute_task_count(files.sparkSession, total_bytes, *_TASK_BYTES), "file"
    )
    return _group_into_blocks(
        _group_into_lines(
            _assign_page_columns(
                _position_visible_marks(_assign_table_cells(partitioned_df))
            )
        )
    ).withColumnRenamed("file", key_col)


def parse_pdf_layout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the titles, paragraphs, tables and figures in the latest version of each PDF, by page."""
    files = get_latest_pdfs_by_metadata(read_table(spark, source, "doc_files")).select(
        "file_name", "content"
    )
    return extract_page_elements(files).drop("emphasis", "type_size", "cells")


def _assign_table_cells(marks: DataFrame) -> DataFrame:
    """Add each mark's ``cell``: the smallest enclosing rectangle that is adjacent to another rectangle.

    A spatial grid limits comparisons to the marks and rectangles in the same tile. Tiles are sized to the rectangles'
    root mean square width and height, so a rectangle overlaps only a few tiles on average.
    """
    tile_window = "OVER (PARTITION BY file, page_id, across, up)"
    box_distance = """greatest(other.x - x - width, x - other.x - other.width,
                        other.y - y - size, y - other.y - other.size)"""
    contains_mark = "it -> x + 0.5 - it.x BETWEEN 0 AND it.width AND y + 0.5 - it.y BETWEEN 0 AND it.size"

    def get_tile_size(extent: str) -> str:
        return f"sqrt(avg(pow(box.{extent}, 2)) OVER (PARTITION BY file, page_id)) AS {extent}_pitch"

    def get_tile_index(start: str, extent: str) -> str:
        return f"floor(({start} + 0.5) / {extent}_pitch)"

    def explode_tiles(start: str, extent: str) -> str:
        bounds = f"floor(({start} - 0.5) / {extent}_pitch), {get_tile_index(f'{start} + {extent}', extent)}"
        return f"explode(nvl2(box, sequence({bounds}), array({get_tile_index(start, extent)})))"

    box = "if(kind = 'box' AND width > 2 AND size > 2, struct(width * size AS area, x, y, width, size), NULL) AS box"
    return (
        marks.selectExpr("*", box)
        .selectExpr("*", get_tile_size("width"), get_tile_size("size"))
        .selectExpr("*", f"{explode_tiles('x', 'width')} AS across")
        .selectExpr("*", f"{explode_tiles('y', 'size')} AS up")
        .selectExpr("*", f"collect_set(box) {tile_window} AS near")
        .selectExpr(
            "* EXCEPT (near)",
            f"box IS NOT NULL AND exists(near, other -> abs({box_distance}) < 1) AS touches",
        )
        .selectExpr(
            "*", "bool_or(touches) OVER (PARTITION BY file, page_id, step) AS is_cell"
        )
        .selectExpr("*", f"collect_set(if(is_cell, box, NULL)) {tile_window} AS cells")
        .filter(
            f"across <=> {get_tile_index('x', 'width')} AND up <=> {get_tile_index('y', 'size')}"
        )
        .selectExpr(
            *marks.columns,
            f"if(kind = 'figure', NULL, array_min(filter(cells, {contains_mark}))) AS cell",
        )
    )


def _position_visible_marks(marks: DataFrame) -> DataFrame:
    """Filter to visible marks and compute their positions. Text in a table cell uses the cell's position."""
    return marks.filter(
        "error IS NOT NULL OR kind = 'figure' OR trim(text) <> '' OR cell IS NOT NULL"
    ).selectExpr(
        *("file", "page_id", "middle", "step", "x", "y"),
        "CASE WHEN error IS NOT NULL THEN 'error' WHEN kind = 'figure' THEN kind ELSE '' END AS kind",
        "coalesce(error, text) AS text",
        "if(kind = 'text', size, NULL) AS size",
        "cell IS NOT NULL AS ruled",
        "coalesce(cell.x, x) AS start",
        "coalesce(cell.x + cell.width, x + width) AS end",
        "x + width AS pen",
        "if(kind = 'figure', -step, floor(coalesce(cell.y + cell.size, y) + 0.31)) AS height",
    )


def _assign_page_columns(marks: DataFrame) -> DataFrame:
    """Flag marks in the right column, which starts at a mark past the center that doesn't continue the previous one."""
    window_template = "OVER (PARTITION BY file, page_id, kind, ruled, height ORDER BY start, step ROWS {})"
    previous_window = window_template.format("BETWEEN 1 PRECEDING AND 1 PRECEDING")
    running_window = window_template.format("UNBOUNDED PRECEDING")
    gap = f"(start - max(end) {previous_window})"
    is_continuation = (
        f"if(ruled, {gap} < 1, try_divide({gap}, size) BETWEEN -0.2 AND 0.7)"
    )
    starts_right_column = f"start >= middle AND (max(start) {previous_window} >= middle OR {is_continuation}) IS NOT TRUE"
    return marks.selectExpr(
        "*",
        "sum(length(text)) OVER (PARTITION BY file, size) AS characters",
        f"{starts_right_column} AS opens",
    ).selectExpr(
        "*",
        "min(if(size IS NULL, NULL, struct(-characters, size))) OVER (PARTITION BY file).size AS body_size",
        f"bool_or(opens) {running_window} AS in_right",
    )


def _group_into_lines(marks: DataFrame) -> DataFrame:
    """Group marks into lines by page column and height, splitting them into ``cells`` at borders or wide gaps."""
    gap = "try_divide(mark.x - marks[i - 1].pen, mark.size)"
    starts_cell = f"if(ruled, mark.start <> marks[i - 1].start, {gap} > 2)"
    word_separator = (
        f"if(mark.depth = marks[i - 1].depth AND abs({gap}) < 0.2, '', ' ')"
    )
    # Safe as a delimiter because this character cannot occur in Latin-1 text.
    cell_delimiter = "│"
    prefix = f"if(i = 0, '', if({starts_cell}, '{cell_delimiter}', {word_separator}))"
    line_text = f"concat_ws('', transform(marks, (mark, i) -> {prefix} || mark.text))"
    cells = rf"transform(split({line_text}, '{cell_delimiter}'), cell -> trim(regexp_replace(cell, '\\s+', ' ')))"
    mark = "struct(start, -rint(y) AS depth, x, step, pen, size, coalesce(text, '') AS text)"
    return (
        marks.groupBy(
            "file",
            "page_id",
            "middle",
            "body_size",
            "kind",
            "ruled",
            "height",
            "in_right",
        )
        .agg(
            *map(
                expr,
                (
                    f"sort_array(collect_list({mark})) AS marks",
                    "max(size) AS size",
                    "max(end) AS end",
                ),
            )
        )
        .withColumn("cells", expr(cells))
        .withColumn(
            "tabbed", expr("exists(marks, mark -> regexp_count(mark.text, chr(9)) > 1)")
        )
        .withColumns(
            {"text": array_join("cells", " | "), "size": coalesce("size", "body_size")}
        )
        .drop("marks")
    )


def _group_into_blocks(lines: DataFrame) -> DataFrame:
    """Merge adjacent lines of the same type into elements. Small print and then figures sort last on each page."""
    page_window = "OVER (PARTITION BY file, page_id)"
    # A line spanning both columns starts a new horizontal band, separating the text above it from the text below.
    band = "count_if(spans) OVER (PARTITION BY file, page_id ORDER BY height DESC)"
    reading_order_window = "OVER (PARTITION BY file, page_id ORDER BY kind, emphasis < 0, band, in_right, height DESC, ruled)"
    line_type = """CASE WHEN kind <> '' THEN kind WHEN emphasis > 0 THEN 'title' WHEN emphasis < 0 THEN 'small_print'
                        WHEN ruled OR tabbed OR size(cells) > 1 THEN 'table'
                        WHEN page_id = 0 AND line = 1 AND short AND NOT ends_sentence THEN 'title'
                        ELSE 'paragraph' END"""
    style = "struct(element_type, size, ruled, in_right)"
    is_continuation = f"""{style} = lag({style}) {reading_order_window} AND kind = ''
                    AND (ruled OR emphasis > 0 OR gap <= {_PARAGRAPH_GAP} * usual_gap)
                    AND NOT lag(element_type = 'paragraph' AND short AND ends_sentence) {reading_order_window}"""
    return (
        lines.selectExpr(
            "*",
            "int(sign(size - body_size)) AS emphasis",
            "NOT in_right AND end > 1.5 * middle AS spans",
        )
        .selectExpr("*", f"{band} AS band")
        .selectExpr(
            "*",
            f"row_number() {reading_order_window} AS line",
            f"lag(if(ruled, NULL, height)) {reading_order_window} - height AS gap",
        )
        .selectExpr(
            "*",
            f"least(min(if(kind = '' AND NOT ruled AND gap > 0, gap, NULL)) {page_window}, 2 * size) AS usual_gap",
            f"length(text) < {_SHORT_LINE} * avg(length(text)) {page_window} AS short",
            "right(text, 1) IN ('.', '!', '?') AS ends_sentence",
        )
        .selectExpr("*", f"{line_type} AS element_type")
        .selectExpr("*", f"({is_continuation}) IS NOT TRUE AS opens")
        .selectExpr(
            "*", f"int(count_if(opens) {reading_order_window} - 1) AS element_position"
        )
        .groupBy(
            "file",
            "page_id",
            "element_position",
            "element_type",
            "emphasis",
            "size",
            "ruled",
        )
        .agg(expr("sort_array(collect_list(struct(line, text, cells))) AS lines"))
        .selectExpr(
            *("file", "page_id", "element_position", "element_type"),
            "nullif(array_join(lines.text, if(element_type = 'table', chr(10), ' ')), '') AS content",
            f"bool_and(element_type = 'figure') {page_window} AS needs_ocr",
            "emphasis",
            "size AS type_size",
            "if(ruled, lines.cells, NULL) AS cells",
        )
    )
