"""The text of HTML pages as typed elements, in built-in expressions only.

No tree is built, so tags need not match and no markup is an error. One pattern cuts a page into tags and text from
left to right without ever going back, which takes time in proportion to the page's length whatever it holds.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    expr,
    isnull,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    to_variant_object,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from storelens.functions.expressions import bind
from storelens.functions.pdf import SCHEMA_VERSION

# Tags that stand within a run of text. A line break is a space, and every other tag ends an element.
INLINE_TAGS = ("a", "b", "i", "em", "strong", "span")
# Tags whose content is not shown.
HIDDEN_TAGS = ("script", "style")
# The type of an element that follows one of these opening tags; any other is 'text'.
ELEMENT_TYPES = {
    "title": "title",
    **{f"h{level}": "heading" for level in range(1, 7)},
    "li": "list_item",
}

# The rest of a tag: up to the next > outside a quoted attribute value, or else to the end.
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+>?"""
_HIDDEN_ELEMENT_PATTERNS = [
    rf"<{name}(?![^\s/>]){_TAG_TAIL_PATTERN}.*?(?:</{name}(?![^\s/>]){_TAG_TAIL_PATTERN}|\z)"
    for name in HIDDEN_TAGS
]
_TOKEN_PATTERN = "(?is)" + "|".join(
    [
        "[^<]++",
        r"<!--.*?(?:-->|\z)",
        *_HIDDEN_ELEMENT_PATTERNS,
        f"<[a-z/!]{_TAG_TAIL_PATTERN}",
        "<",
    ]
)
_ENTITY_PATTERN = "&(?:[A-Za-z][A-Za-z0-9]*+|#[0-9]++|#[xX][0-9A-Fa-f]++);"


def extract_html_elements(html: Column | str) -> Column:
    """``(type, content)`` of each run of text between two separating tags, in order. Null markup has none."""

    def element(block: Column) -> Column:
        parts = split(block, ">", 2)
        content = trim(regexp_replace(bind(parts[1], decode_references), r"\s+", " "))
        return struct(parts[0].alias("type"), content.alias("content"))

    tokens = regexp_extract_all(coalesce(html, lit("")), lit(_TOKEN_PATTERN), 0)
    blocks = split(
        concat_ws("", lit("text>"), transform(tokens, _normalize_token)), "<"
    )
    return F.filter(transform(blocks, element), lambda found: found["content"] != "")


def decode_references(text: Column) -> Column:
    """The text with each named character reference of HTML 4, and each valid numeric one, decoded once."""
    named = expr(
        f"map({', '.join(f'{name!r}, {code}' for name, code in name2codepoint.items())})"
    )

    def decoded(piece: Column) -> Column:
        hexadecimal = conv(regexp_extract(piece, "^&#[xX]0*(.{1,6});$", 1), 16, 10)
        decimal = regexp_extract(piece, "^&#0*([0-9]{1,7});$", 1)
        numbered = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
        name = substring(piece, 2, length(piece) - 2)
        code = when(piece.startswith("&#"), numbered).otherwise(
            try_element_at(named, name)
        )
        return coalesce(
            when(piece.startswith("&"), bind(code, _decode_code_point)), piece
        )

    pieces = regexp_extract_all(text, lit(f"[^&]++|{_ENTITY_PATTERN}|&"), 0)
    return when(
        text.contains("&"), concat_ws("", transform(pieces, decoded))
    ).otherwise(text)


def parse_html(html: str) -> Column:
    """The parse result as a variant, shaped like that of a PDF file. A page without any text has failed."""

    def result(found: Column) -> Column:
        elements = transform(
            found,
            lambda element, at: element.withField("id", at).withField(
                "page_id", lit(0)
            ),
        )
        error = when(isnull(html), "the page has no markup").when(
            size(found) == 0, "the page shows no text"
        )
        document = struct(elements.alias("elements"))
        metadata = struct(lit(SCHEMA_VERSION).alias("schema_version"))
        return struct(
            document.alias("document"),
            error.alias("error_status"),
            metadata.alias("metadata"),
        )

    return to_variant_object(bind(extract_html_elements(html), result))


def _normalize_token(token: Column) -> Column:
    """A token as text in which the only markup is ``<type>`` at the start of an element."""
    vanishing = [
        "!--",
        *HIDDEN_TAGS,
        *INLINE_TAGS,
        *(f"/{name}" for name in INLINE_TAGS),
    ]
    written = {name: f"<{kind}>" for name, kind in ELEMENT_TYPES.items()}
    written |= dict.fromkeys(vanishing, "") | dict.fromkeys(["br", "/br"], " ")
    name = lower(regexp_extract(token, r"^<(!--|/?[^\s/>]*)", 1))
    tag = try_element_at(
        map_from_arrays(lit(list(written)), lit(list(written.values()))), name
    )
    return (
        when(~token.startswith("<"), token)
        .when(token == "<", "&lt;")
        .otherwise(coalesce(tag, lit("<text>")))
    )


def _decode_code_point(code: Column) -> Column:
    """Null for zero, a surrogate or a number beyond Unicode."""
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    # Without a byte order mark in front, the character U+FEFF would be taken for one.
    return when(
        is_valid,
        decode(unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0"))), "UTF-32"),
    )
