"""Tests for volume I/O, parsing, chunking and page layout. All file contents are synthetic."""

import time
import tracemalloc
import zlib

import pytest
from pyarrow import fs

from storelens.functions.variants import parse_json_strict
from storelens.operators.frames import create_local_df
from storelens.operators.quality import KeyConstraintError
from storelens.plans.documents import chunking, layout, parsing, topics, uploads
from storelens.plans.search import indexing
from storelens.sources import volume
from storelens.sources.tables import read_table
from tests.odd_rows import make_numbered_words, make_parse_result_json, pdf
from tests.plain_pdf_reader import parse_sections
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

FILES_SCHEMA = "file_name string, content binary"


def test_write_files_round_trips_bytes_and_overwrites_existing_files(spark, tmp_path):
    volume_path = str(tmp_path / "a volume")
    files = {
        "empty.pdf": b"",
        "_x.gz": bytes(range(256)),
        ".é #%41:*.pdf": b"\r\n",
        "y.PDF": b"a long first version",
    }
    assert (
        volume.write_files(
            create_local_df(spark, files.items(), FILES_SCHEMA), volume_path
        )
        == 4
    )
    volume.write_files(
        create_local_df(spark, [("y.PDF", b"short")], FILES_SCHEMA), volume_path
    )
    assert dict(
        collect_sorted_tuples(
            volume.read_files(spark, volume_path).select("file_name", "content")
        )
    ) == files | {"y.PDF": b"short"}
    listing_df = volume.list_files(spark, volume_path, "*.pdf").drop("modified_at")
    assert collect_sorted_tuples(listing_df) == [(".é #%41:*.pdf", 2), ("empty.pdf", 0)]


def test_volume_listing_is_distributed_across_partitions(spark, tmp_path):
    volume.write_files(
        spark.range(300).selectExpr(
            "id || '.pdf' AS file_name", "binary('') AS content"
        ),
        str(tmp_path),
    )
    partition_sizes = (
        volume.list_files(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .toPandas()
        .value_counts()
    )
    assert (
        partition_sizes.sum() == 300
        and len(partition_sizes) == spark.sparkContext.defaultParallelism
    )


def test_unsharded_listing_uses_bounded_memory(tmp_path):
    def measure_peak_memory(file_count):
        for index in range(file_count):
            (tmp_path / f"{index}.pdf").touch()
        tracemalloc.start()
        listed_count = sum(
            1
            for _ in volume._iter_shard_entries(
                fs.LocalFileSystem(), str(tmp_path), volume._NO_SHARD, page=100
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert listed_count == file_count
        return peak_bytes

    baseline_bytes = measure_peak_memory(500)
    assert measure_peak_memory(10_000) < 2 * baseline_bytes


def test_paginated_listing_matches_list_files(spark, tmp_path):
    (tmp_path / "folder.pdf").mkdir()
    for name in ["a.pdf", "_b.pdf", "é #%41.pdf", "d.pdf", "e.pdf", "other.txt"]:
        (tmp_path / name).write_text(name)
    paginated_df = volume._list_unsharded_files(
        spark, str(tmp_path), "*.pdf", page=2
    ).select("file_name", "size_bytes")
    assert collect_sorted_tuples(paginated_df) == collect_sorted_tuples(
        volume.list_files(spark, str(tmp_path), "*.pdf").drop("modified_at")
    )
    assert (
        paginated_df.count() == 5
        and volume._list_unsharded_files(spark, str(tmp_path), "*.png").isEmpty()
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="Not a file name"):
        volume.write_files(
            create_local_df(spark, [("../out.pdf", b"x")], FILES_SCHEMA),
            str(tmp_path / "volume"),
        )
    assert not (tmp_path / "out.pdf").exists()


def test_ingested_folder_produces_chunk_table_with_primary_key(
    spark, workspace, tmp_path
):
    for name, content in {
        "a.pdf": pdf(["one two"], ["three"]),
        "broken.pdf": b"?",
        "notes.txt": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert uploads.ingest_folder(workspace, str(tmp_path), "*.pdf").count() == 2
    chunks_df = chunking.parse_and_chunk_files(spark, workspace, workspace)
    assert collect_sorted_tuples(chunks_df) == [
        ("a.pdf#0", 0, "one two three", "a.pdf\none two three", "a.pdf")
    ]
    status_df = parsing.parse_status_report(spark, workspace)
    assert collect_sorted_tuples(status_df) == [
        ("a.pdf", "2.0", True),
        ("broken.pdf", "2.0", False),
    ]
    assert workspace.properties(chunking.CHUNKS)[chunking.PRIMARY_KEY] == "chunk_id"
    assert chunking.check_index_readiness(workspace).first().ready


def test_pdf_text_is_unescaped_and_split_only_on_line_feeds(spark, odd):
    parsed_by_file = {
        row[0]: row[1:4]
        for row in collect_sorted_tuples(parsing.parse_pdf_files(spark, odd))
    }
    assert parsed_by_file["rules.pdf"] == (
        True,
        3,
        "a (b) c\\d\n\nrefund\tin 30\xa0days\x85café\r\nstream\nend\\",
    )
    assert parsed_by_file["scan.pdf"] == (True, 1, "")
    assert (
        parsed_by_file["cut.pdf"]
        == parsed_by_file["empty.pdf"]
        == parsed_by_file["locked.pdf"]
        == (False, None, None)
    )


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"error_status":null},"x":1', False),
        ('{"error_status":null}}] and more', False),
        ("1,2", False),
        ("1],[2", False),
        ("", False),
        ('{"error_status":null,"a":{"k":1,"k":2}}', True),
        (" null ", True),
    ],
)
def test_parse_json_strict_requires_single_complete_value(spark, text, valid):
    is_valid_df = create_local_df(spark, [(text,)], "json string").select(
        parse_json_strict("json").isNotNull()
    )
    assert is_valid_df.first()[0] == valid


def test_duplicate_json_keys_parse_regardless_of_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    source = write_tables(
        tmp_path,
        parsed_docs=[("a.pdf", '{"error_status": "no", "error_status": null}', None)],
    )
    assert collect_sorted_tuples(parsing.parse_status_report(session, source)) == [
        ("a.pdf", None, True)
    ]


def test_word_window_chunking_is_lossless_and_avoids_shuffle(spark):
    expected_chunk_counts = {0: 0, 1: 1, 100: 1, 101: 2, 180: 2, 181: 3, 20_000: 250}
    documents_df = create_local_df(
        spark,
        [(str(n), make_numbered_words(n)) for n in expected_chunk_counts],
        "file_name string, text string",
    )
    chunks_df = chunking.chunk_by_word_window(documents_df)
    assert "Exchange" not in get_physical_plan(chunks_df)
    rows = sorted(collect_dicts(chunks_df), key=lambda row: row["chunk_position"])
    for word_count, chunk_count in expected_chunk_counts.items():
        chunks = [
            row["chunk_to_retrieve"].split()
            for row in rows
            if row["source_file"] == str(word_count)
        ]
        assert len(chunks) == chunk_count
        assert [
            word for i, chunk in enumerate(chunks) for word in chunk[20 if i else 0 :]
        ] == make_numbered_words(word_count).split()


def test_chunk_table_with_primary_key_violations_is_not_index_ready(spark, workspace):
    with pytest.raises(KeyConstraintError):
        chunking.store_chunks(
            workspace,
            create_local_df(spark, [("a",), ("a",), (None,)], "chunk_id string"),
        )
    assert collect_sorted_tuples(chunking.check_index_readiness(workspace)) == [
        (3, 1, 1, False, False)
    ]


def test_chunks_with_null_or_duplicate_ids_are_quarantined(spark, odd, workspace):
    chunking.explode_prepared_chunks(spark, odd, workspace)
    valid_df = workspace.read(chunking.CHUNKS).select("chunk_id", "chunk_position")
    assert collect_sorted_tuples(valid_df) == [("12", -1), ("A", 7), ("a", 0)]
    assert {
        row["chunk_id"] for row in collect_dicts(workspace.read(chunking.QUARANTINE))
    } == {"twice", None}


def _make_multipage_pdf(*streams: bytes) -> bytes:
    """Build a PDF with one compressed content stream per page and objects stored in reverse page order."""
    page_refs = " ".join(
        f"{10 + 2 * page} 0 R" for page in range(len(streams))
    ).encode()
    objects = [
        b"1 0 obj << /Type /Catalog /Pages 2 0 R >> endobj",
        b"2 0 obj << /Kids [%s] >> endobj" % page_refs,
    ]
    for page, stream in enumerate(streams):
        objects.append(
            b"%d 0 obj << /Type /Page /Contents %d 0 R >> endobj"
            % (10 + 2 * page, 11 + 2 * page)
        )
        body = b"<< /Filter /FlateDecode >>\nstream\n%s\nendstream" % zlib.compress(
            stream
        )
        objects.append(b"%d 0 obj %s endobj" % (11 + 2 * page, body))
    return b"%PDF-1.5\n" + b"\n".join(reversed(objects)) + b"\n%%EOF"


def test_layout_detects_titles_paragraphs_tables_and_figures(spark):
    first_page = rb"""
        BT /F1 10 Tf 1 0 0 1 50 600 Tm (Item) Tj 200 0 Td (Days) Tj -200 -12 Td <42616c6d> Tj 200 0 Td (30) Tj ET
        BT /F2 18 Tf 50 740 Td (Returns \(2024\)) Tj ET
        BT /F1 10 Tf 12 TL 50 700 Td [(Br) 20 (ing) -300 (the receipt to the)] TJ (caf\351 counter in any store.) '
        0 -30 Td (Opened goods are not taken back.) Tj ET
        q /Logo Do Q"""
    files = [
        ("a.pdf", _make_multipage_pdf(first_page, b"BI /W 1 ID (junk) Tj EI")),
        ("b.pdf", b"?"),
        ("c.pdf", pdf(["x"])),
    ]
    assert collect_sorted_tuples(
        layout.extract_page_elements(create_local_df(spark, files, FILES_SCHEMA)).drop(
            "emphasis", "type_size", "cells"
        )
    ) == [
        ("a.pdf", 0, 0, "title", "Returns (2024)", False),
        (
            "a.pdf",
            0,
            1,
            "paragraph",
            "Bring the receipt to the café counter in any store.",
            False,
        ),
        ("a.pdf", 0, 2, "paragraph", "Opened goods are not taken back.", False),
        ("a.pdf", 0, 3, "table", "Item | Days\nBalm | 30", False),
        ("a.pdf", 0, 4, "figure", None, False),
        ("a.pdf", 1, 0, "figure", None, True),
        ("b.pdf", None, 0, "error", "not a PDF file", False),
        ("c.pdf", None, 0, "error", "no readable page", False),
    ]


def _draw_text_line(x, y, text, font_size=10):
    return f"BT /F1 {font_size} Tf {x} {y} Td ({text}) Tj ET "


def _draw_table_row(x, y, *cells, width=100):
    positioned_cells = zip(range(x, 612, width), cells)
    return "".join(
        f"{left} {y} {width} 16 re S {_draw_text_line(left + 3, y + 4, cell)}"
        for left, cell in positioned_cells
    )


def test_compressed_two_column_pdf_is_indexed_by_section_in_reading_order(
    spark, workspace, tmp_path
):
    first_page = [
        _draw_text_line(320, 686, "height", 14)
        + _draw_text_line(320, 700, "Working at", 14)
        + _draw_text_line(320, 660, "Hold the ladder."),
        _draw_text_line(50, 740, "A title that runs across both of the columns", 18),
        f"q 2 0 0 2 30 0 cm q 1 0 0 1 10 300 cm {_draw_text_line(0, 50, 'Refunds  take', 5)} Q",
        f"{_draw_text_line(10, 344, 'thirty days.', 5)} Q",
        _draw_table_row(50, 640, "Item", "Days")
        + _draw_table_row(50, 624, "Lip balm", ""),
        _draw_text_line(280, 30, "Page 1", 7),
    ]
    second_page = _draw_table_row(
        50, 700, "a", "b", "c", "d", width=128
    ) + _draw_text_line(50, 730, "Never climb alone.")
    content = _make_multipage_pdf(" ".join(first_page).encode(), second_page.encode())
    files = [
        (1, "a.pdf", content),
        (
            2,
            "a.pdf",
            _make_multipage_pdf(_draw_text_line(50, 700, "No heading here.").encode()),
        ),
        (3, "other.pdf", content.replace(b"/FlateDecode", b"/ASCII85Decode", 1)),
        (4, "damaged.pdf", content.replace(b"stream\nx", b"stream\n?", 1)),
    ]
    chunks_df = indexing.index_pdf_sections(
        spark, write_tables(tmp_path, layout_files=files), workspace
    )
    title = "A title that runs across both of the columns"
    refund_text = "Refunds take thirty days. Item Days Lip balm"
    assert collect_sorted_tuples(
        chunks_df.select(
            "chunk_id", "heading", "first_page", "chunk_to_retrieve", "table_rows"
        )
    ) == [
        ("1#0", title, 1, refund_text, ["Item|Days", "Lip balm|"]),
        (
            "1#1",
            "Working at height",
            1,
            "Hold the ladder. Never climb alone. a b c d",
            ["a|b|c|d"],
        ),
        ("2#0", None, 1, "No heading here.", []),
    ]
    failed_df = workspace.read(indexing.FAILED_FILES).select("file_id", "reason")
    assert collect_sorted_tuples(failed_df) == [
        (3, layout.UNREADABLE_PAGE_MESSAGE),
        (4, layout.UNREADABLE_PAGE_MESSAGE),
    ]
    question_df = create_local_df(
        spark, [(1, "climb the ladder")], "question_id int, query_text string"
    )
    assert (
        indexing.search_index(question_df, workspace.read(indexing.VECTOR_INDEX), k=1)
        .first()
        .chunk_id
        == "1#1"
    )


def test_columns_are_split_at_each_page_midpoint(spark):
    page = "".join(
        _draw_text_line(x, y, f"{x}/{y}") for x in (50, 400) for y in (700, 688)
    ).encode()
    content = _make_multipage_pdf(page, page).replace(
        b"/Kids", b"/MediaBox [0 0 612 792] /Kids"
    )
    content = content.replace(b"/Contents 13", b"/MediaBox [0 0 1224 792] /Contents 13")
    elements_df = layout.extract_page_elements(
        create_local_df(spark, [("a.pdf", content)], FILES_SCHEMA)
    )
    assert collect_sorted_tuples(
        elements_df.select("page_id", "element_position", "content")
    ) == [
        (0, 0, "50/700 50/688"),
        (0, 1, "400/700 400/688"),
        (1, 0, "50/700 | 400/700\n50/688 | 400/688"),
    ]


def test_layout_runtime_scales_linearly_with_page_content(spark):
    def time_extraction(row_count):
        table = [[f"{row}{column}" for column in "ab"] for row in range(row_count)]
        content_stream = "".join(
            f"1 0 0 1 0 -16 cm q {_draw_table_row(50, 700, *cells)} Q "
            for cells in table
        )
        start_time = time.perf_counter()
        [element] = layout.extract_page_elements(
            create_local_df(
                spark,
                [("a.pdf", _make_multipage_pdf(content_stream.encode()))],
                FILES_SCHEMA,
            )
        ).collect()
        assert element.cells == table
        return time.perf_counter() - start_time

    # Each table row has 13 PDF operators.
    baseline_seconds = time_extraction(620)
    assert time_extraction(3100) < 7 * baseline_seconds


def test_layout_partition_size_stays_bounded_as_file_count_grows(spark):
    content = _make_multipage_pdf(_draw_text_line(50, 700, "One line.").encode())

    def get_max_files_per_partition(file_count):
        padded_content_expr = (
            f"X'{content.hex()}' || binary(repeat(' ', int(100000 + id))) AS content"
        )
        elements_df = layout.extract_page_elements(
            spark.range(file_count).selectExpr("id", padded_content_expr)
        )
        partition_ids = [
            partition_id
            for [partition_id] in elements_df.selectExpr(
                "spark_partition_id()"
            ).collect()
        ]
        assert len(partition_ids) == file_count
        return max(map(partition_ids.count, partition_ids))

    assert (
        get_max_files_per_partition(100) < 45 and get_max_files_per_partition(400) < 45
    )


def test_sections_match_reference_parser_and_no_files_are_dropped(
    spark, any_source, workspace
):
    files = read_table(spark, any_source, "layout_files").collect()
    expected = [
        (file.file_id, position, *section)
        for file in files
        for position, section in enumerate(
            parse_sections(bytes(file.content)) if b"/Kids" in file.content else []
        )
    ]
    chunks_df = indexing.index_pdf_sections(spark, any_source, workspace)
    assert_same_rows(
        chunks_df.drop("chunk_id", "source_file", "chunk_to_embed"), expected
    )
    assert workspace.read(indexing.LAYOUT_ELEMENTS).select(
        "file_id"
    ).distinct().count() == len(files)


def test_layout_preserves_words_and_order_of_plain_text_parse(spark, sample):
    words_by_file = {}
    elements = collect_dicts(layout.parse_pdf_layout(spark, sample))
    for row in sorted(
        elements,
        key=lambda element: (element["page_id"] or 0, element["element_position"]),
    ):
        if row["element_type"] != "error":
            words_by_file.setdefault(row["file_name"], []).extend(
                (row["content"] or "").split()
            )
    plain_text_rows = collect_dicts(
        parsing.parse_pdf_files(spark, sample).where("parse_ok")
    )
    assert words_by_file == {
        row["file_name"]: row["document_text"].split() for row in plain_text_rows
    }


def test_semantic_chunking_splits_at_topic_boundaries(spark, tmp_path):
    refund_text = " ".join(f"A refund needs receipt number {n}." for n in range(6))
    ladder_text = " ".join(
        f"Store ladder {n} behind the safety gate." for n in range(10, 16)
    )
    title = {"type": "title", "content": "Handbook"}
    section_header = {"type": "section_header", "content": "Fees"}
    parsed_json = make_parse_result_json(
        title,
        f"{refund_text} {ladder_text}",
        section_header,
        {"type": "table", "content": "a. | b\nc | d"},
        "Bye.",
    )
    source = write_tables(tmp_path, parsed_docs=[("h.pdf", parsed_json, None)])
    assert [
        row[3]
        for row in collect_sorted_tuples(
            topics.chunk_documents_by_meaning(spark, source)
        )
    ] == [
        f"h.pdf > Handbook\nHandbook {refund_text}",
        f"h.pdf > Handbook\n{ladder_text}",
        "h.pdf > Handbook > Fees\nFees a. | b\nc | d",
        "h.pdf > Handbook > Fees\nBye.",
    ]


def test_semantic_chunking_splits_oversized_sentence(spark, tmp_path):
    source = write_tables(
        tmp_path,
        parsed_docs=[("a.pdf", make_parse_result_json(make_numbered_words(800)), None)],
    )
    assert [
        len(row[2].split())
        for row in collect_sorted_tuples(
            topics.chunk_documents_by_meaning(spark, source)
        )
    ] == [160] * 5


def test_semantic_chunks_contain_every_word_exactly_once(spark, any_source):
    text_by_file = {}
    for row in sorted(
        collect_dicts(topics.chunk_documents_by_meaning(spark, any_source)),
        key=lambda r: r["chunk_position"],
    ):
        assert len(row["chunk_to_retrieve"].split()) <= 200
        text_by_file[row["source_file"]] = text_by_file.get(
            row["source_file"], ""
        ) + "".join(row["chunk_to_retrieve"].split())
    documents_df = parsing.filter_valid_documents(
        read_table(spark, any_source, "parsed_docs")
    )
    full_text_df = documents_df.select("file_name", parsing.document_text())
    assert text_by_file == {
        name: "".join(text.split())
        for name, text in full_text_df.collect()
        if text and text.strip()
    }
