"""Small source tables of edge cases: nulls, ties, duplicates, orphan keys, corrupt files and malformed JSON.

All data is synthetic, including the people, the chat turns and the deliberately corrupted text.
"""

from __future__ import annotations

import json
from datetime import date

import numpy as np
import pyarrow as pa

from tests.support import at, make_source_table


def pdf(*pages: list[str], trailer: str = "%%EOF") -> bytes:
    streams = [
        "stream\nBT\n"
        + "".join(f"({line}) Tj\nT*\n" for line in page)
        + "ET\nendstream\n"
        for page in pages
    ]
    return f"%PDF-1.4\n{''.join(streams)}{trailer}\n".encode("latin-1")


def make_numbered_words(count: int) -> str:
    return " ".join(f"w{number}" for number in range(1, count + 1))


def make_parse_result_json(*contents: object, **fields: object) -> str:
    elements = [
        c if isinstance(c, dict) else {"type": "text", "content": c, "page_id": 0}
        for c in contents
    ]
    return json.dumps(
        {"document": {"elements": elements}, "error_status": None} | fields
    )


def make_prepared_document_json(*entries: object) -> str:
    return json.dumps({"document": {"contents": entries}})


def vector(*leading_values: float | None) -> list[float | None]:
    return [*leading_values, *[0.0] * (64 - len(leading_values))]


def change(
    chunk_id: str, version: int, change_type: str, text: str | None, **fields: object
) -> dict:
    row = {
        "chunk_id": chunk_id,
        "commit_version": version,
        "change_type": change_type,
        "committed_at": at(version),
    }
    return (
        row
        | {
            "source_file": "a.pdf",
            "chunk_position": 0,
            "chunk_to_retrieve": text,
            "chunk_to_embed": text,
        }
        | fields
    )


def message(role: str, content: object, **fields: object) -> str:
    return json.dumps({"type": "message", "role": role, "content": content} | fields)


def span(
    span_id: int | None,
    parent_id: int | None,
    span_type: str | None,
    name: str | None = "step",
    **fields: object,
) -> dict:
    return {
        "span_id": span_id,
        "parent_span_id": parent_id,
        "span_type": span_type,
        "span_name": name,
    } | fields


def make_trace(trace_id: int, day: float, **fields: object) -> dict:
    return {
        "trace_id": trace_id,
        "request_time": at(day),
        "trace_state": "OK",
        "deployment": "supervisor",
    } | fields


def _make_output_text(text: object) -> dict:
    return {"type": "output_text", "text": text}


def _make_tool_json(item_type: str, **fields: object) -> str:
    return json.dumps({"type": item_type} | fields)


_NEW_YEAR = date(2024, 1, 1)
_YEAR_END = date(2024, 12, 31)
_DEEP_SPAN_CHAIN = [
    span(n, n - 1, "CHAIN", duration_ms=n) for n in range(70, 1, -1)
] + [span(1, None, "AGENT", "root")]
_DUPLICATE_TRACE = make_trace(
    1,
    10,
    session_id=1,
    question_id=1,
    duration_ms=15000,
    response_text="REFUND, see A.PDF",
    spans=_DEEP_SPAN_CHAIN,
)

EDGE_CASE_TABLES = {
    "retail_customers": [
        (
            1,
            "Ana",
            "Eks",
            "a@x.example",
            "Gold",
            "online",
            "dry",
            "Aytown",
            "AA",
            _NEW_YEAR,
        ),
        (
            2,
            "Ana",
            "Eks",
            "a@x.example",
            "gold",
            "in-store",
            "",
            "Aytown",
            "aa",
            _NEW_YEAR,
        ),
        (3, "Zoë", None, "A@x.example", "Gold ", None, None, None, None, None),
        {"customer_id": 4},
        {"customer_id": -5, "loyalty_tier": "Bronze"},
    ],
    "products": [
        (1, "Élan", "Balm", "Skincare", "Peel", 1.00, True, 4.0),
        (2, "Zed", "Balm", "Skincare", "Peel", 1.01, False, 4.1),
        (3, None, None, None, None, None, None, None),
        (9_000_000_000, "Zed ", "Comb", "Nails", None, -2.345, True, 0.0),
        (5, "Zed", "Unsold", "Makeup", "Base", 3.0, None, 5.0),
    ],
    "stores": [
        (1, "Shop", "Aytown", "AA", "00001", 1000, "Flagship", _NEW_YEAR, "Em En"),
        (2, "Shop", "Aytown", "AA", "00002", 1001, "Flagship", None, None),
        {"store_id": 3, "store_type": "express"},
        {"store_id": 4},
    ],
    "retail_orders": [
        (1, 1, "online", None, _NEW_YEAR, "Cash", 20.01, 0.005),
        (2, 2, "in-store", 1, _YEAR_END, "CASH", 20.02, None),
        (3, 3, "in-store", 2, date(2024, 10, 3), None, None, 1.0),
        (4, None, "Online", 1, None, "Cash", 5.0, 0.0),
        (5, 77, "in-store", 99, date(2023, 12, 31), "Cash", 5.0, 0.0),
        (6, 4, None, None, date(2024, 10, 2), "Cash", 5.0, 0.0),
        (7, 1, "in-store", None, _NEW_YEAR, "Cash", 5.0, 0.0),
        (8, 1, "in-store", 1, date(2024, 10, 2), "Cash", 0.0, 0.0),
    ],
    "order_items": [
        (1, 1, 1, 2, 10.0, 0.0),
        (2, 2, 2, 1, 10.0, 0.0),
        (3, 2, 2, 1, 10.0, 0.0),
        (4, 3, 3, 4, 10.0, 0.5),
        (5, 4, 9_000_000_000, -1, 5.0, 0.3),
        (6, 5, None, 48, 1.0, 1.0),
        (7, 6, 1, None, 1.0, 0.0),
        (8, 404, 404, 1, None, None),
        (9, 8, 2, 0, 3.0, 0.31),
    ],
    "inventory": [
        (1, 1, 5, 5, _YEAR_END, True),
        (1, 1, 5, 5, _YEAR_END, True),
        (1, 1, 5, 7, _YEAR_END, False),
        (1, 2, -2, None, None, True),
        (1, 2, None, 3, None, True),
        (2, 3, 9, 3, _NEW_YEAR, True),
        (2, 3, 1, 3, None, None),
        (3, 404, None, None, None, True),
        (99, 1, 0, 1, _NEW_YEAR, True),
    ],
    # Synthetic file contents, some deliberately corrupted.
    "doc_files": [
        (1, "rules.pdf", at(1), pdf([make_numbered_words(300)])),
        (2, "rules.pdf", at(2), pdf(["older twin"])),
        (
            3,
            "rules.pdf",
            at(2),
            pdf(
                [r"a \(b\) c\\d", "", "refund\tin 30\xa0days\x85café\r"],
                [],
                ["stream", "end\\"],
            ),
        ),
        (4, "Q&A #2 100% é [x]*?.pdf", at(1), pdf([make_numbered_words(100)])),
        (5, "_draft.pdf", at(1), pdf([make_numbered_words(101)])),
        (6, ".hidden: a%20b.pdf", at(1), pdf([make_numbered_words(180)])),
        (7, "empty.pdf", at(1), b""),
        (8, "cut.pdf", at(1), pdf(["was fine"])),
        (9, "cut.pdf", at(2), pdf(["no end"], trailer="")),
        (10, "locked.pdf", at(1), pdf(["secret"], trailer="/Encrypt\n%%EOF")),
        (11, "page.pdf", at(1), b"<html>%PDF- %%EOF</html>"),
        (12, "scan.pdf", at(1), pdf([])),
        (13, "LOUD.PDF", at(1), pdf(["upper case"])),
        (14, "rules.pdf.bak", at(1), b"x"),
        (15, "README", at(1), b""),
        (16, "twin.pdf", at(1), pdf([make_numbered_words(100)])),
    ],
    "parsed_docs": [
        (
            "good.pdf",
            make_parse_result_json(
                make_numbered_words(180),
                None,
                7,
                ["x"],
                {"content": "💄\u00a0end"},
                metadata={"schema_version": 2.0},
            ),
            make_prepared_document_json(
                {
                    "chunk_id": "a",
                    "chunk_position": 0,
                    "chunk_to_retrieve": 'é "q"\n',
                    "chunk_to_embed": "",
                },
                {
                    "chunk_id": "A",
                    "chunk_position": "007",
                    "chunk_to_retrieve": [1, 2],
                    "chunk_to_embed": True,
                },
                {"chunk_id": "twice", "chunk_position": "-1"},
                {"chunk_id": 12, "chunk_position": -1},
                {"chunk_id": None, "chunk_position": 1.5},
                {"chunk_position": "99999999999"},
                None,
                "text",
            ),
        ),
        (
            "again.pdf",
            make_parse_result_json(" \t\n", metadata={"schema_version": None}),
            make_prepared_document_json({"chunk_id": "twice"}),
        ),
        (
            "no_list.pdf",
            '{"error_status": null, "document": {"elements": {}}}',
            '{"document": {"contents": {"a": 1}}}',
        ),
        (
            "text_null.pdf",
            make_parse_result_json("x", error_status="null"),
            make_prepared_document_json({"chunk_id": "a"}),
        ),
        (
            "listed.pdf",
            make_parse_result_json(
                "x", error_status=[], metadata={"schema_version": "1.1"}
            ),
            None,
        ),
        (
            "missing.pdf",
            '{"Error_Status": null, "document": {"error_status": null}}',
            None,
        ),
        (
            "cut.pdf",
            '{"metadata": {"schema_version": "2.0"}, "error_status": null',
            None,
        ),
        (
            "leftover.pdf",
            '{"metadata": {"schema_version": "2.0"}, "error_status": null}}',
            None,
        ),
        ("array.pdf", '[{"error_status": null}]', None),
        (
            "cut_chunks.pdf",
            make_parse_result_json("one"),
            '{"document": {"contents": [{"chunk_id": "z"}',
        ),
        ("null.pdf", None, None),
    ],
    "chunk_changes": [
        change("edited", 1, "insert", "old text", embedding=vector(1, 1)),
        change(
            "edited",
            200,
            "update",
            "Refund in 30 days, refund!",
            embedding=vector(1, 0.2),
            chunk_position=None,
        ),
        change(
            "edited",
            200,
            "update",
            "Refund in 30 days, refund!",
            embedding=vector(1, 0.2),
            chunk_position=None,
        ),
        change("gone", 2, "insert", "refund", embedding=vector(1)),
        change("gone", 201, "delete", "refund"),
        change("back", 3, "insert", "same", embedding=vector(0, 1)),
        change("back", 10, "delete", "same"),
        change("back", 202, "insert", "same", embedding=vector(0, 1), chunk_position=1),
        change("moved", 4, "insert", "café 💄" * 60, embedding=vector(-1)),
        change(
            "moved",
            203,
            "update",
            "café 💄" * 60,
            embedding=vector(-1),
            chunk_position=2,
        ),
        change("blanked", 5, "insert", None),
        change("blanked", 204, "update", "", embedding=vector()),
        change("brief", 205, "insert", "x"),
        change("brief", 206, "delete", "x"),
        change("clock", 7, "delete", "skewed"),
        change("clock", 6, "insert", "skewed", committed_at=at(300)),
        change(
            "é-copy", 8, "insert", "notice", embedding=vector(2, 2), source_file=None
        ),
        change(
            "z-copy", 8, "insert", "notice", embedding=vector(1, 1), source_file="b.pdf"
        ),
        change(
            "Z-copy", 8, "insert", "NOTICE", embedding=vector(4, 4), source_file="b.pdf"
        ),
        change("y-copy", 8, "insert", None, embedding=vector(1, 1), source_file=None),
        change("short", 9, "insert", "?!", embedding=[1.0] * 32),
        change("holed", 9, "insert", "cafe", embedding=vector(1, None)),
    ],
    "product_costs": [(1, 4.0), (2, None), (99, 0.0)],
    "guideline_reviews": [
        (1, 1, 1, "kind", "Be kind.", True),
        (2, 98, 1, "kind", "Be kind.", False),
        (3, 1, 2, "short", "Use at most 2 words.", None),
        (4, 1, 3, "witty", "Be witty.", None),
        (5, 1, 9, None, None, True),
    ],
    "layout_files": [(1, "a.pdf", b""), (2, "a.pdf", pdf(["no page tree"]))],
    "pages": [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<script>1"),
        (4, "u", "<li>é &amp;<p x='"),
        (5, "v", "null"),
    ],
    "eval_questions": [
        (1, "days REFUND?", ["Refund", "refund", None, "", "100%"], vector(1)),
        (2, "notice", [], vector(3, 3)),
        (3, "Café", None, vector(0, 0, 1)),
        (4, None, ["x"], None),
        (5, " ? ", [" days"], vector()),
        (6, "same notice", ["same"], [1.0] * 32),
    ],
    # Synthetic chat turns and malformed JSON.
    "chat_items": [
        (1, 1, at(), message("user", "Hello")),
        (
            3,
            1,
            at(),
            message(
                "assistant",
                [
                    _make_output_text("a"),
                    {"type": "refusal"},
                    5,
                    _make_output_text(7),
                    _make_output_text("b "),
                ],
            ),
        ),
        (2, 1, at(), _make_tool_json("function_call", call_id="c", name="run_sql")),
        (2, 1, at(), _make_tool_json("function_call", call_id="c", name="run_sql")),
        (4, 1, at(), _make_tool_json("function_call_output", call_id="c")),
        (5, 1, at(minutes=30), _make_tool_json("function_call", call_id="c", name=5)),
        (
            6,
            1,
            at(minutes=60, microseconds=1),
            message("assistant", [_make_output_text("kept")], id=None),
        ),
        (7, 1, at(2), message("assistant", '\u00a0\t{"a": 1}\u2003\n', id="m")),
        (8, 1, at(3), message("assistant", "\xa0\u3000")),
        (9, 1, at(3), message("Assistant", "wrong case")),
        (10, 1, at(3), message("assistant", [])),
        (11, 2, at(), '{"role": "assistant", "type": null, "content": "untyped"}'),
        (12, 2, at(1), message("assistant", {"text": "an object"})),
        (13, 2, at(1), _make_tool_json("function_call", call_id="")),
        (14, 2, at(1), _make_tool_json("function_call", call_id=5)),
        (15, 2, at(1), _make_tool_json("function_call", call_id="5")),
        (16, 2, at(2), _make_tool_json("function_call_output", call_id=5)),
        (17, 2, at(2), _make_tool_json("function_call_output", call_id="c")),
        (18, 3, at(), None),
        (19, 3, at(), '{"type": "message", "role": "assis'),
        (20, 3, at(), "[1]"),
        (21, 3, at(), message("assistant", "late") + " junk"),
        (22, 3, at(), " {} "),
        (23, 4, at(-20000), message("assistant", "null")),
        (24, 5, at(), r'{"role": "\u0061ssistant", "content": "escaped role"}'),
    ],
    "agent_traces": [
        _DUPLICATE_TRACE,
        _DUPLICATE_TRACE,
        make_trace(
            2,
            10.99,
            question_id=2,
            duration_ms=15001,
            request_text="Refund days",
            spans=[],
        ),
        make_trace(
            3,
            10.99,
            question_id=2,
            duration_ms=1250,
            deployment="tool_calling",
            request_text="refund DAYS zzz",
        ),
        make_trace(
            4,
            11,
            question_id=3,
            deployment=None,
            trace_state="ERROR",
            request_text="zzz",
            spans=[None],
        ),
        make_trace(
            5,
            11,
            question_id=404,
            session_id=404,
            duration_ms=1234567,
            request_text="notice",
        ),
        make_trace(
            6,
            10,
            duration_ms=49,
            spans=[
                span(
                    1,
                    2,
                    "TOOL",
                    failed=True,
                    chunk_ids=["back", "back", None, "gone", "unknown"],
                ),
                span(
                    2, 1, "LLM", input_tokens=2_000_000_000, output_tokens=2_000_000_000
                ),
                span(3, 3, "LLM", input_tokens=2_000_000_000),
                span(4, None, "AGENT", "first"),
                span(4, None, "AGENT", "second"),
                span(None, 4, None, chunk_ids=["back"]),
                span(6, 99, "TOOL"),
                span(7, 4, "AGENT", None),
            ],
        ),
        make_trace(
            7,
            301,
            spans=[
                span(1, None, "RETRIEVER", chunk_ids=["back", "gone", "clock", "Gone"])
            ],
        ),
    ],
}


def generate_fuzzed_table(name: str, seed: int, size: int = 150) -> pa.Table:
    """Sample each column independently from a table's edge cases, producing many ties and hot keys.

    Row IDs stay unique, except in tables with at-least-once delivery, which also get exact duplicate rows.
    """
    rng = np.random.default_rng([seed, *name.encode()])
    edge_cases = make_source_table(name, EDGE_CASE_TABLES[name])
    columns = {
        column: edge_cases[column].take(rng.integers(len(edge_cases), size=size))
        for column in edge_cases.column_names
    }
    key_column = {"inventory": None, "chunk_changes": "commit_version"}.get(
        name, edge_cases.column_names[0]
    )
    if key_column:
        columns[key_column] = pa.array(rng.permutation(size)).cast(
            edge_cases[key_column].type
        )
    table = pa.table(columns)
    add_duplicates = name in (
        "inventory",
        "chunk_changes",
        "chat_items",
        "agent_traces",
    )
    return (
        pa.concat_tables([table, table.take(rng.integers(3, size=size // 2))])
        if add_duplicates
        else table
    )
