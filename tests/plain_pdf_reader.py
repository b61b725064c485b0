"""Line-by-line reference PDF parser for verifying section chunks. Supports only the syntax used in the sample guides."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

PAGE_CENTER_X = 306


def parse_sections(content: bytes) -> list[tuple]:
    """Return ``(heading, first page, body, table rows)`` for each section with a body, or ``[]`` for an unreadable file."""
    if (
        not content.startswith(b"%PDF-")
        or b"%%EOF" not in content
        or b"/Encrypt" in content
    ):
        return []
    try:
        lines = [
            (page, *line)
            for page, stream in enumerate(_iter_page_streams(content), start=1)
            for line in _parse_lines(stream)
        ]
    except zlib.error:
        return []
    char_counts = Counter()
    for _, size, cells, _ in lines:
        char_counts[size] += sum(map(len, cells))
    body_size = min(char_counts, key=lambda size: (-char_counts[size], size), default=0)
    heading = None
    sections = []
    for size, group in groupby(
        (line for line in lines if line[1] >= body_size), key=lambda line: line[1]
    ):
        group = list(group)
        text = " ".join(
            word
            for line in group
            for cell in line[2]
            for word in re.findall(r"(?a)\S+", cell)
        )
        if size > body_size:
            heading = text
        else:
            sections.append(
                (
                    heading,
                    group[0][0],
                    text,
                    ["|".join(cells) for _, _, cells, in_table in group if in_table],
                )
            )
    return sections


def _iter_page_streams(content: bytes) -> Iterator[str]:
    objects = dict(re.findall(rb"(?s)(\d+) 0 obj\n(.*?)\nendobj", content))
    for page_id in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", content)[1]
    ):
        header, _, data = objects[
            re.search(rb"/Contents (\d+)", objects[page_id])[1]
        ].partition(b"stream\n")
        if b"/Filter" in header:
            data = zlib.decompress(data if b"/FlateDecode" in header else b"")
        yield data.decode("latin-1")


def _decode_escape(escape: re.Match) -> str:
    return chr(int(escape[1], 8)) if escape[1].isdigit() else escape[1]


def _parse_lines(stream: str) -> list[tuple]:
    """Return ``(font size, cells, in_table)`` for each line in reading order."""
    transform_stack = [(1.0, 0.0, 0.0)]
    fragments = []
    boxes = []
    for line in re.sub(r"(?s)\nBI .*?\nEI", "", stream).split("\n"):
        scale, offset_x, offset_y = transform_stack[-1]
        op = line.rpartition(" ")[2]
        operands = [float(n) for n in re.findall(r"(?<!\S)-?[\d.]*\d(?= )", line)]
        if op in ("Tj", "TJ"):
            text = re.sub(
                r"\\(\d{3}|.)",
                _decode_escape,
                "".join(re.findall(r"\(((?:[^()\\]|\\.)*)\)", line)),
            )
            fragments.append(
                (
                    offset_x + scale * x,
                    offset_y + scale * y,
                    round(font_size * text_scale * scale, 2),
                    text,
                )
            )
        elif op in ("q", "Q"):
            transform_stack = (
                [*transform_stack, transform_stack[-1]]
                if op == "q"
                else transform_stack[:-1]
            )
        elif op == "cm":
            transform_stack[-1] = (
                scale * operands[0],
                offset_x + scale * operands[4],
                offset_y + scale * operands[5],
            )
        elif op in ("BT", "Tm"):
            text_scale, x, y = operands[3:] or (1, 0, 0)
        elif op in ("Td", "T*"):
            x, y = (
                (x + text_scale * operands[0], y + text_scale * operands[1])
                if operands
                else (x, y - text_scale * leading)
            )
        elif op == "Tf":
            font_size = operands[0]
        elif op == "TL":
            leading = operands[0]
        elif op == "S":
            corner = offset_x + scale * operands[0], offset_y + scale * operands[1]
            boxes.append(
                (
                    *corner,
                    corner[0] + scale * operands[2],
                    corner[1] + scale * operands[3],
                )
            )
    is_single_column = any(box[0] <= PAGE_CENTER_X <= box[2] for box in boxes)
    rows = defaultdict(list)
    for x, y, size, text in sorted(fragments):
        in_table = any(box[0] <= x < box[2] and box[1] <= y < box[3] for box in boxes)
        rows[
            x >= PAGE_CENTER_X and not is_single_column, -round(y, 1), size, in_table
        ].append(text)
    return [
        (size, cells, in_table)
        for (_, _, size, in_table), cells in sorted(rows.items())
    ]
