"""Extract text, rectangles and images from PDF pages, with their positions in page coordinates.

Python is used only to locate and decompress each page's content stream. Operators are tokenized with a regex and
interpreted by a stateful scan over their rows, so no shuffle is needed. Text is decoded as Latin-1 and assumed to use
a monospaced font.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    char,
    coalesce,
    col,
    concat,
    conv,
    decode,
    expr,
    flatten,
    get,
    hypot,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    rint,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from storelens.operators.scanning import explode_with_state

# Character width as a fraction of the font size.
CHARACTER_WIDTH = 0.6
# Horizontal center used for pages without a MediaBox.
_DEFAULT_PAGE_CENTER_X = 306.0

_OBJECT = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+obj\b(.*?)(?:endobj|\Z)", re.DOTALL)
_INDIRECT_REFERENCE = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+R\b")
_STREAM = re.compile(rb"(.*?)stream\r?\n(.*)endstream", re.DOTALL)
_MEDIA_BOX = re.compile(rb"/MediaBox\s*\[\s*(-?\d+\.?\d*)\s+\S+\s+(-?\d+\.?\d*)")
_FLATE_ONLY = re.compile(rb"/Filter\s*(?:/FlateDecode\b|\[\s*/FlateDecode\s*\])")

# A string operand: a literal in parentheses (at most one level of nesting) or a hex string in angle brackets.
_STRING = r"\((?:[^()\\]++|\\.|\([^()]*+\))*+\)|<[0-9A-Fa-f\s]*+>"

# Content stream operators that affect layout, each with its preceding operands.
_INLINE_IMAGE = r"\bBI\s.*?\sEI\b"
_EXTERNAL_IMAGE = r"\sDo\b"
_SHOW_TEXT = rf"(?:{_STRING}|\[(?:{_STRING}|[-+\d.\s]++)*+\])\s*+(?:T[jJ]|['\x22])"
# Td and TD move the text position, Tm sets the text matrix, Tf the font size and TL the leading. cm updates the
# current transformation matrix (CTM), and re draws a rectangle.
_NUMERIC_OPERATOR = r"(?<![-\w.])(?:[-+]?[\d.]++\s++){1,6}+(?:T[dDmfL]|cm|re)\b"
# T* moves to the next line, BT begins a text object, q saves the graphics state and Q restores it.
_NO_OPERAND_OPERATOR = r"(?<![/\w])(?:T\*|(?:BT|q|Q)\b)"
_OPERATOR = "(?s)" + "|".join(
    (
        _INLINE_IMAGE,
        _EXTERNAL_IMAGE,
        _SHOW_TEXT,
        _NUMERIC_OPERATOR,
        _NO_OPERAND_OPERATOR,
    )
)

_PAGE_TYPE = pa.struct({"middle": pa.float64(), "stream": pa.string()})


def extract_page_streams(content_col: str) -> Column:
    """Return each page's horizontal center (``middle``) and content ``stream``, in page tree order.

    The stream is null if it is corrupt or uses an unsupported filter.
    """
    return arrow_udf(
        _extract_streams_batch, "array<struct<middle: double, stream: string>>"
    )(content_col)


def extract_marks(pages: DataFrame) -> DataFrame:
    """Explode each page's ``stream`` into one row per operator, with its index (``step``) and any ``mark`` it draws.

    A mark is a ``(kind, x, y, width, size, text)`` struct for a 'text', 'box' or 'figure', anchored at its lower left
    corner. ``size`` is the rendered font size, or the height of a box. A page without operators keeps one row.
    """
    graphics_state = struct(
        _identity_matrix().alias("page"),
        lit(1.0).alias("font"),
        lit(0.0).alias("leading"),
    )
    initial_state = struct(
        array(graphics_state).alias("saved"),
        _identity_matrix().alias("line"),
        lit(0.0).alias("advance"),
    )
    state = col("state")
    step = col("item")
    ctm = col("state.saved")[0]["page"]
    mark = (
        when(step["text"].isNotNull(), _text_mark(state, step["text"]))
        .when(step["op"] == "re", _rectangle_mark(ctm, step["numbers"]))
        .when(
            step["op"].isin("EI", "Do"),
            _build_mark("figure", ctm[4], ctm[5], lit(0.0), lit(0.0)),
        )
    )
    operators_df = explode_with_state(
        pages.withColumn("stream", _steps("stream")),
        "stream",
        initial_state,
        _apply_operator,
    )
    return operators_df.withColumns({"step": col("at"), "mark": mark}).drop(
        "at", "state", "item"
    )


def _apply_operator(state: Column, step: Column) -> Column:
    """Return the state after an operator: the ``saved`` graphics state stack, ``line`` matrix and text ``advance``."""
    op = step["op"]
    current = state["saved"][0]
    stack_tail = F.slice(state["saved"], 2, size(state["saved"]))
    first = get(step["numbers"], 0)
    second = get(step["numbers"], 1)
    matrix = when(size(step["numbers"]) == 6, step["numbers"]).otherwise(
        _identity_matrix()
    )

    def update_graphics_state(name: str, value: Column) -> Column:
        return concat(array(current.withField(name, value)), stack_tail)

    stack = (
        when(op == "Tf", update_graphics_state("font", first))
        .when(op == "TL", update_graphics_state("leading", first))
        .when(op == "TD", update_graphics_state("leading", -second))
        .when(
            op == "cm",
            update_graphics_state("page", _multiply_matrices(matrix, current["page"])),
        )
        .when(op == "q", concat(array(current), state["saved"]))
        .when((op == "Q") & (size(stack_tail) > 0), stack_tail)
        .otherwise(state["saved"])
    )
    line_matrix = (
        when(
            op == "T*", _translate_matrix(state["line"], lit(0.0), -current["leading"])
        )
        .when(op.isin("Td", "TD"), _translate_matrix(state["line"], first, second))
        .when(op.isin("BT", "Tm"), matrix)
        .otherwise(state["line"])
    )
    total_advance = state["advance"] + coalesce(
        _text_width(state, step["text"]), lit(0.0)
    )
    advance = when(op.isin("T*", "Td", "TD", "BT", "Tm"), 0.0).otherwise(total_advance)
    return struct(
        stack.alias("saved"), line_matrix.alias("line"), advance.alias("advance")
    )


def _identity_matrix() -> Column:
    return expr("array(1D, 0D, 0D, 1D, 0D, 0D)")


def _steps(stream_col: str) -> Column:
    """Parse each operator into ``(op, numbers, text)``. The two quote operators expand to T* followed by their text."""

    def parse_operator(token: Column) -> Column:
        shows_text = F.left(token, lit(1)).isin("(", "<", "[")
        numbers = regexp_extract_all(token, lit(r"[-+\d.]+"), 0).try_cast(
            "array<double>"
        )
        return struct(
            F.right(token, lit(2)).alias("op"),
            when(~shows_text & ~token.startswith("BI"), numbers).alias("numbers"),
            when(shows_text, _decode_text_operand(token)).alias("text"),
        )

    def expand_quote_operator(token: Column) -> Column:
        return when(
            F.right(token, lit(1)).isin("'", '"'), array(lit("T*"), token)
        ).otherwise(array(token))

    return transform(
        flatten(
            transform(
                regexp_extract_all(stream_col, lit(_OPERATOR), 0), expand_quote_operator
            )
        ),
        parse_operator,
    )


def _transform_point(x: Column, y: Column, matrix: Column) -> tuple[Column, Column]:
    return (
        x * matrix[0] + y * matrix[2] + matrix[4],
        x * matrix[1] + y * matrix[3] + matrix[5],
    )


def _translate_matrix(matrix: Column, x: Column, y: Column) -> Column:
    return concat(F.slice(matrix, 1, 4), array(*_transform_point(x, y, matrix)))


def _multiply_matrices(left: Column, right: Column) -> Column:
    linear = (
        left[row] * right[column] + left[row + 1] * right[column + 2]
        for row in (0, 2)
        for column in (0, 1)
    )
    return array(*linear, *_transform_point(left[4], left[5], right))


def _build_mark(kind: str, *geometry: Column, text: Column | None = None) -> Column:
    fields = (
        value.alias(name) for name, value in zip(("x", "y", "width", "size"), geometry)
    )
    return struct(
        lit(kind).alias("kind"), *fields, lit(text).cast("string").alias("text")
    )


def _text_width(state: Column, text: Column) -> Column:
    return length(text) * CHARACTER_WIDTH * state["saved"][0]["font"]


def _text_mark(state: Column, text: Column) -> Column:
    line_matrix = state["line"]
    ctm = state["saved"][0]["page"]
    font_size = state["saved"][0]["font"]
    origin = _transform_point(
        *_transform_point(state["advance"], lit(0.0), line_matrix), ctm
    )
    scale_x, scale_y = (
        hypot(line_matrix[i], line_matrix[i + 1]) * hypot(ctm[i], ctm[i + 1])
        for i in (0, 2)
    )
    rendered_size = rint(100 * F.abs(font_size) * scale_y) / 100
    return _build_mark(
        "text", *origin, _text_width(state, text) * scale_x, rendered_size, text=text
    )


def _rectangle_mark(ctm: Column, operands: Column) -> Column:
    x, y, width, height = (get(operands, i) for i in range(4))
    (x0, y0), (x1, y1) = (
        _transform_point(*corner, ctm) for corner in ((x, y), (x + width, y + height))
    )
    return _build_mark(
        "box", least(x0, x1), least(y0, y1), F.abs(x1 - x0), F.abs(y1 - y0)
    )


def _decode_text_operand(token: Column) -> Column:
    """Decode the operand of a text-showing operator. A large negative adjustment in a TJ array becomes a space."""

    def decode_segment(segment: Column) -> Column:
        inner = substring(segment, 2, length(segment) - 2)
        from_hex = decode(unhex(regexp_replace(inner, r"\s", "")), "ISO-8859-1")
        return (
            when(segment.startswith("("), _unescape_literal(inner))
            .when(segment.startswith("<"), from_hex)
            .otherwise(" ")
        )

    segments = regexp_extract_all(
        token, lit(rf"(?s){_STRING}|-(?:[2-9]\d\d|\d{{4,}})"), 0
    )
    return array_join(transform(segments, decode_segment), "")


def _unescape_literal(literal: Column) -> Column:
    def unescape_part(part: Column) -> Column:
        escaped = substring(part, 2, 3)
        return (
            when(~part.startswith("\\"), part)
            .when(escaped.rlike("^[0-7]"), char(conv(escaped, 8, 10).cast("int")))
            .otherwise(translate(escaped, "nrt\n", "  \t"))
        )

    parts = regexp_extract_all(literal, lit(r"(?s)[^\\]++|\\[0-7]{1,3}|\\."), 0)
    return when(
        literal.contains("\\"), array_join(transform(parts, unescape_part), "")
    ).otherwise(literal)


def _extract_streams_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_pdf_streams(content) for content in contents.to_pylist()],
        pa.list_(_PAGE_TYPE),
    )


def _extract_pdf_streams(content: bytes) -> list[tuple[float, str | None]]:
    """Return ``(center_x, stream)`` for each page. A page without a MediaBox inherits its nearest ancestor's."""
    objects = dict(_OBJECT.findall(content))
    roots = [
        root
        for body in objects.values()
        if b"/Catalog" in body
        for root in _find_references(body, b"/Pages")
    ]
    stack = [(root, _DEFAULT_PAGE_CENTER_X) for root in roots]
    pages = []
    visited = set()
    while stack:
        object_id, center_x = stack.pop()
        if object_id in visited or object_id not in objects:
            continue
        visited.add(object_id)
        if media_box := _MEDIA_BOX.search(objects[object_id]):
            center_x = (float(media_box[1]) + float(media_box[2])) / 2
        if b"/Kids" in objects[object_id]:
            stack += [
                (child, center_x)
                for child in reversed(_find_references(objects[object_id], b"/Kids"))
            ]
        else:
            streams = [
                _decompress_stream(objects.get(ref, b""))
                for ref in _find_references(objects[object_id], b"/Contents")
            ]
            pages.append(
                (
                    center_x,
                    None if None in streams else b"\n".join(streams).decode("latin-1"),
                )
            )
    return pages


def _find_references(body: bytes, key: bytes) -> list[bytes]:
    match = re.search(key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", body)
    return _INDIRECT_REFERENCE.findall(match[1]) if match else []


def _decompress_stream(body: bytes) -> bytes | None:
    stream = _STREAM.match(body)
    if not stream or b"/Filter" not in stream[1]:
        return stream[2] if stream else b""
    try:
        return zlib.decompress(stream[2]) if _FLATE_ONLY.search(stream[1]) else None
    except zlib.error:
        return None
