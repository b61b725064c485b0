"""Tests for suffix-array deduplication against brute-force window counts, and string sorting against sorted()."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.llm import repeats
from storelens.llm.queries import removed_repeats
from storelens.llm.repeats import remove_repeated_substrings
from storelens.llm.string_sort import sort_strings
from storelens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_duplicate_and_null_id_rows,
    generate_text,
    replace_words,
)
from tests.support import collect_dicts, collect_sorted_tuples


def _find_repeats_brute_force(texts, length):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[pos : pos + length]
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in enumerate(encoded):
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[data[pos : pos + length]] > 1:
                repeat_mask[pos : pos + length] = b"x" * length
        removed_spans = [
            {"start": match.start(), "length": len(match[0])}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": removed_spans,
            "kept": retained_bytes,
        }


def _assert_matches_brute_force(spark, texts, length, **kwargs):
    actual = collect_dicts(
        remove_repeated_substrings(documents(spark, texts), length, **kwargs)
    )
    assert sorted(actual, key=lambda row: row["doc_id"]) == list(
        _find_repeats_brute_force(texts, length)
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70),
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 69), st.sampled_from([0, 1, 255])), max_size=3
        )
    ),
)
def test_sorts_strings_with_long_common_prefixes(width, edits):
    strings = np.full((len(edits), width), 7, np.uint8)
    for row, row_edits in zip(strings, edits):
        for pos, byte in row_edits:
            row[pos % width] = byte
    order, lcp_lengths = sort_strings(strings)
    expected = sorted(map(bytes, strings))
    assert (
        sorted(order) == list(range(len(edits)))
        and list(map(bytes, strings[order])) == expected
    )
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_sample_matches_brute_force(spark, tiny):
    texts = [
        row.text
        for row in read_corpus_table(spark, tiny, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, retained_bytes in map(
            dict.values, _find_repeats_brute_force(texts, 200)
        )
    ]
    assert sorted(collect_sorted_tuples(removed_repeats(spark, tiny))) == expected


@pytest.mark.parametrize("crowded", [4096, 3])
def test_edge_cases_boundaries_and_frequent_passages_match_brute_force(spark, crowded):
    at_threshold = generate_text(2, 99)[:200]
    below_threshold = generate_text(3, 99)[:199]
    split_text = generate_text(4, 99)[:300]
    passage = generate_text(5, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            at_threshold,
            f"<{at_threshold}>",
            f"A{below_threshold}B",
            f"C{below_threshold}D",
            split_text,
            split_text[:150],
            split_text[150:],
        ),
        *(
            "é" * 100 + "ü",
            "x" + "é" * 100 + "ö",
            "\0" * 201,
            "b" * 200,
            EDGE_CASE_TEXTS[-1][30_000:70_000],
        ),
        *(
            f"{generate_text(n + 10, n)} {replace_words(passage, n)} {generate_text(n + 100, 40 - n)}"
            for n in range(40)
        ),
    ]
    _assert_matches_brute_force(spark, texts, 200, crowded=crowded, shard_bytes=30_000)


@pytest.mark.parametrize(("length", "crowded"), [(2, 4096), (13, 4096), (16, 400)])
def test_random_texts_with_many_short_repeats_match_brute_force(spark, length, crowded):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(150))) for _ in range(150)]
    _assert_matches_brute_force(spark, texts, length, crowded=crowded, shard_bytes=4000)


def test_result_is_independent_of_batch_and_bucket_boundaries(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_HASHED_AT_ONCE", 97)
    monkeypatch.setattr(repeats, "_PIECES_AT_ONCE", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    texts = [
        f"{generate_text(n + 1, n % 7)} {replace_words(generate_text(0, 30), n % 40)} {generate_text(n + 100, 5)}"
        for n in range(60)
    ]
    _assert_matches_brute_force(session, texts, 40, shard_bytes=600)


def test_counts_duplicate_rows_once_and_handles_empty_input(spark):
    text = generate_text(0, 100)
    assert collect_sorted_tuples(
        remove_repeated_substrings(make_duplicate_and_null_id_rows(spark, text))
    ) == [(7, len(text), [], text.encode())]
    assert collect_sorted_tuples(
        remove_repeated_substrings(documents(spark, [None]))
    ) == [(0, 0, [], b"")]
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two bytes"):
        remove_repeated_substrings(documents(spark, []), length=1)
