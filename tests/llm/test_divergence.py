"""Tests for the source divergence audit against reference SQL, and its pointer sort against Python's ``sorted``."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.llm import divergence
from storelens.llm.queries import source_divergence
from storelens.llm.queries_sql import SOURCE_DIVERGENCE
from storelens.llm.tables import read_corpus_table
from storelens.llm.term_sort import TermPointers, count_terms
from storelens.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

ROWS = "lang string, source string, text string"
TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aAbZ @[`{1\0é😀", "abcdefg", "x" * 8, "x" * 72])
).map("".join)


def _terms(text):
    return re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_pointer_sort_is_stable_and_marks_run_starts(texts):
    pointers = TermPointers(pa.array(texts))
    terms = [term for text in texts for term in _terms(text)]
    order, run_starts = pointers.sort(np.array([0, len(terms)]))
    assert order.tolist() == sorted(range(len(terms)), key=terms.__getitem__)
    assert pointers.spell(order[run_starts]).to_pylist() == [
        term.decode() for term in sorted(set(terms))
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "en"]), st.sampled_from("st"), TEXT_STRATEGY),
        min_size=1,
    )
)
def test_counts_term_and_document_frequencies_per_source(rows):
    term_freqs = Counter(
        (lang, source, term.decode())
        for lang, source, text in rows
        for term in _terms(text)
    )
    doc_freqs = Counter(
        (lang, source, term.decode())
        for lang, source, text in rows
        for term in set(_terms(text))
    )
    actual = count_terms(
        pa.record_batch(list(map(list, zip(*rows))), ["lang", "source", "text"])
    )
    assert_same_rows(
        pa.table(actual),
        [(*key, term_freqs[key], doc_freqs[key]) for key in term_freqs],
    )


def test_sample_audit_matches_reference_sql(spark, sample):
    expected = run_reference_sql(
        SOURCE_DIVERGENCE, documents=read_corpus_table(spark, sample, "documents")
    )
    assert_same_rows(source_divergence(spark, sample), collect_sorted_tuples(expected))


def test_edge_case_rows_across_many_tiles_match_reference_sql(spark, no_broadcast):
    rng = random.Random(0)
    words = [*generate_text(0, 150).split(), "É", "é", "～", "😀"]
    langs = [None, "", "en"]
    sources = [None, "", "～", "😀", *"abc", *["hot"] * 5]
    rows = [
        (rng.choice(langs), rng.choice(sources), " ".join(rng.sample(words, 40)))
        for _ in range(400)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS] + [
        ("en", "wordless", None),
        ("en", "silent", ""),
    ]
    rows += [("en", "copies", " ".join(words[-110:]))] * 30
    rows += [("rare", "a", "x"), ("rare", "b", "y"), ("lone", "a", "")]
    docs_df = create_local_df(spark, rows, ROWS)
    expected = collect_sorted_tuples(
        run_reference_sql(SOURCE_DIVERGENCE, documents=docs_df)
    )
    assert ("rare", "a", "pair", "b", 0, 1) in expected and max(
        row[-1] for row in expected
    ) == 50
    assert_same_rows(
        divergence.audit_sources(with_conflicting_columns(docs_df), tile=(3, 40)),
        expected,
    )


def test_smoothed_probability_is_exact_beyond_64_bits(spark):
    counts_df = create_local_df(
        spark,
        [(10**13, 7 * 10**13, 10**7)],
        "used bigint, total bigint, vocabulary bigint",
    )
    expected = 1 + 10**9 * (10**13 + 5) // (7 * 10**13 + 5 * 10**7)
    assert (
        counts_df.select(divergence._smoothed_probability("used", "total", 5)).first()[
            0
        ]
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert divergence.audit_sources(create_local_df(spark, [], ROWS)).isEmpty()
    with pytest.raises(ValueError, match="smoothing"):
        divergence.audit_sources(create_local_df(spark, [], ROWS), smoothing=0)
