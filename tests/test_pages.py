"""Tests that compare HTML parsing with a character-by-character reference parser. All markup is synthetic."""

import random
import re
import string
from html.entities import name2codepoint

import pytest

from storelens.functions.html import extract_html_elements
from storelens.operators.frames import create_local_df
from storelens.plans.documents import chunking, pages, parsing
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    collect_sorted_tuples,
    write_tables,
)

ELEMENT_TYPE_BY_TAG = {"title": "title", "li": "list_item"} | {
    f"h{level}": "heading" for level in range(1, 7)
}


def _find_tag_end(html, pos):
    prev_char = ""
    while pos < len(html) and html[pos] != ">":
        if html[pos] in "'\"" and prev_char == "=":
            pos = (
                html.find(html[pos], pos + 1)
                if html[pos] in html[pos + 1 :]
                else len(html) - 1
            )
        prev_char = prev_char if html[pos] in string.whitespace else html[pos]
        pos = pos + 1
    return pos + 1


def _decode_char_reference(reference):
    name, decimal, hexadecimal = reference.groups()
    codepoint = (
        name2codepoint.get(name, 0)
        if name
        else int(decimal) if decimal else int(hexadecimal, 16)
    )
    return (
        chr(codepoint)
        if 0 < codepoint <= 0x10FFFF and not 0xD800 <= codepoint <= 0xDFFF
        else reference[0]
    )


def plain_elements(html):
    elements, pos = [["text", ""]], 0
    while pos < len(html):
        if html.startswith("<!--", pos):
            pos = (html + "-->").index("-->", pos + 4) + 3
        elif not re.match("<[A-Za-z/!]", html[pos : pos + 2]):
            elements[-1][1] += html[pos]
            pos += 1
        else:
            tag = re.compile(r"</?[^\s/>]*", re.ASCII).match(html, pos)[0][1:].lower()
            pos = _find_tag_end(html, pos + 2)
            if tag in ("script", "style"):
                closing_tag = re.compile(
                    rf"</{tag}(?=[\s/>]|\Z)", re.ASCII | re.IGNORECASE
                ).search(html, pos)
                pos = (
                    _find_tag_end(html, closing_tag.end()) if closing_tag else len(html)
                )
            elif tag.removeprefix("/") == "br":
                elements[-1][1] += " "
            elif tag.removeprefix("/") not in ("a", "b", "i", "em", "strong", "span"):
                elements.append([ELEMENT_TYPE_BY_TAG.get(tag, "text"), ""])
    texts = (
        re.sub(
            r"(?a)&(?:(\w+)|#(\d+)|#[xX]([\da-fA-F]+));", _decode_char_reference, text
        )
        for _, text in elements
    )
    texts = (re.sub(r"(?a)\s+", " ", text).strip(" ") for text in texts)
    return [
        (element_type, text) for (element_type, _), text in zip(elements, texts) if text
    ]


def _extract_elements(spark, html_pages):
    parsed_df = create_local_df(
        spark, enumerate(html_pages), "id int, html string"
    ).select("id", extract_html_elements("html"))
    return [list(map(tuple, elements)) for _, elements in sorted(parsed_df.collect())]


def test_handles_scripts_char_references_and_malformed_tags(spark):
    expected = {
        "<TITLE>A &amp; B</title><h2 class=x>Re<b>turns</B></h2><ul><li>One<br/>two<li> </ul>end": [
            *[
                ("title", "A & B"),
                ("heading", "Returns"),
                ("list_item", "One two"),
                ("text", "end"),
            ]
        ],
        'a<script>var t = "</p>";</SCRIPT >b<!-- <p> -->c<style>p > a {}</style>d': [
            ("text", "abcd")
        ],
        "<p title='1 > 0' it's>1 < 2 <3": [("text", "1 < 2 <3")],
        "&amp;lt; &lt;p&gt; &Eacute;&#233;&#x1F600;&#xFEFF; &#32; x&nbsp;": [
            ("text", "&lt; <p> Éé😀﻿ x\xa0")
        ],
        "&apos; &amp &#0; &#xD800; &#99999999999;": [
            ("text", "&apos; &amp &#0; &#xD800; &#99999999999;")
        ],
        "</h1>closed<scripts>shown</script>apart": [
            ("text", "closed"),
            ("text", "shown"),
            ("text", "apart"),
        ],
        **{
            f"kept{unclosed} lost<p>too": [("text", "kept")]
            for unclosed in ("<!--", "<script>", '<a href="')
        },
    }
    assert dict(zip(expected, _extract_elements(spark, expected))) == expected


def test_fuzzed_markup_matches_reference_parser(spark):
    rng = random.Random(0)
    fragments = [*"<>/='\" \n&;#xé!-", "<p", "<B>", "</a>", "<li>", "<h3 ", "<br"]
    fragments += ["<!--", "-->", "<style>", "</style", "amp", "65"]
    html_pages = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    assert _extract_elements(spark, html_pages) == list(map(plain_elements, html_pages))


@pytest.mark.parametrize(
    "piece", ["<p>x", "<a b='c' ", "<!-- -", "&", "< ", "<script></scrip"]
)
def test_large_page_does_not_cause_stack_overflow(spark, piece):
    assert _extract_elements(spark, [piece * 30_000]) == [
        plain_elements(piece * 30_000)
    ]


def test_parse_returns_elements_and_status_for_every_page(spark, any_source):
    parsed_df = pages.parse_html_pages(spark, any_source)
    assert "Exchange" not in get_physical_plan(parsed_df)
    expected = []
    for page_id, url, html in collect_sorted_tuples(
        run_duckdb_query(any_source, "FROM pages")
    ):
        elements = plain_elements(html or "")
        element_types, texts = (
            [element[field] for element in elements] for field in (0, 1)
        )
        expected.append(
            (page_id, url, bool(elements), element_types, texts, not elements)
        )
    assert_same_rows(
        parsed_df.selectExpr("* EXCEPT (error_status)", "error_status IS NOT NULL"),
        expected,
    )


def test_chunk_job_and_status_report_read_parsed_pages(
    spark, workspace, tmp_path, caplog
):
    source = write_tables(
        tmp_path,
        pages=[
            (1, "u", "<h1>Returns</h1><p>30 days"),
            (2, "u", None),
            (3, None, "<p>"),
        ],
    )
    with caplog.at_level("INFO", "storelens"):
        chunks = collect_sorted_tuples(
            pages.parse_and_chunk_pages(spark, source, workspace)
        )
    assert chunks == [
        ("1.html#0", 0, "Returns 30 days", "1.html\nReturns 30 days", "1.html")
    ]
    assert "Parsed 1 pages; 2 failed" in caplog.text
    assert (
        collect_sorted_tuples(
            chunking.chunk_parsed_documents(spark, workspace, workspace)
        )
        == chunks
    )
    assert [
        ok
        for *_, ok in collect_sorted_tuples(
            parsing.parse_status_report(spark, workspace)
        )
    ] == [True, False, False]
