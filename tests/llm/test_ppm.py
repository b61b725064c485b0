"""Tests for PPM code lengths against a reference coder, and for PPM-based scoring and language identification."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from storelens.llm.language_id import fit_language_models, identify_languages
from storelens.llm.lm_scoring import score_documents
from storelens.llm.ppm import BOUNDARY_BYTE, ContextTrie, extract_byte_ngrams
from storelens.llm.queries import language_model_scores, predicted_languages
from storelens.llm.queries_sql import UNIGRAM_SCORES
from storelens.llm.tables import read_corpus_table
from storelens.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    make_duplicate_and_null_id_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"


class ReferencePpmCoder:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self._steps(text):
                for depth in range(order + 1):
                    self.followers[context[order - depth :]][byte] += 1

    def _steps(self, text):
        data = BOUNDARY_BYTE * self.order + text.encode() + BOUNDARY_BYTE
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def _chance(self, context, byte):
        probability, excluded = 1, set()
        for start in range(self.order + 1):
            if symbol_counts := self.followers.get(context[start:]):
                total = sum(
                    count
                    for symbol, count in symbol_counts.items()
                    if symbol not in excluded
                ) + len(symbol_counts)
                if byte in symbol_counts:
                    return probability * symbol_counts[byte] / total
                probability *= len(symbol_counts) / total
                excluded |= symbol_counts.keys()
        return probability / (256 - len(excluded))

    def bits(self, text):
        return -sum(math.log2(self._chance(*step)) for step in self._steps(text))


def _build_trie(texts, order):
    ngrams = extract_byte_ngrams(pa.array(texts, pa.string()), order)
    return ContextTrie((ngrams.distinct.to_numpy(), np.bincount(ngrams.ids)), order)


def _normalize_text(text):
    return " ".join(
        re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé \0", max_size=30), min_size=1),
    st.text("abcé \0", max_size=30),
    st.integers(1, 6),
)
def test_code_lengths_match_reference_coder(training_texts, text, order):
    ngrams = extract_byte_ngrams(pa.array([text]), order)
    [bits] = ngrams.sums(
        _build_trie(training_texts, order).prices(ngrams.distinct.to_numpy())
    )
    assert bits == pytest.approx(
        ReferencePpmCoder(training_texts, order).bits(text), rel=1e-6
    )


@pytest.mark.parametrize("context", [b"abr", b"xra", b"xxa", b"xyz", BOUNDARY_BYTE * 3])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(
        -_build_trie(["abracadabra", "bar"], 3).prices(ngrams)
    ).sum() == pytest.approx(1)


def test_sample_scores_match_reference_sql(spark, sample):
    docs_df = read_corpus_table(spark, sample, "documents")
    held_out_ids = [
        row.doc_id
        for row in docs_df.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 7 == 2
    ]
    expected = run_reference_sql(
        UNIGRAM_SCORES, documents=docs_df, held_out=pa.table({"doc_id": held_out_ids})
    )
    scores = language_model_scores(spark, sample).toArrow()
    assert_same_rows(
        scores.select(expected.column_names), collect_sorted_tuples(expected)
    )


def test_held_out_text_scores_higher_than_reversed_text(spark, tiny):
    docs_df = read_corpus_table(spark, tiny, "documents").select("doc_id", "text")
    reversed_df = docs_df.where("doc_id BETWEEN 1 AND 30").selectExpr(
        "-doc_id", "reverse(text)"
    )
    scores = dict(
        score_documents(docs_df.union(reversed_df), expr("doc_id <= 30"))
        .select("doc_id", "score")
        .collect()
    )
    assert all(scores[-doc_id] < scores[doc_id] < 0 for doc_id in range(1, 31))


def test_sharded_scores_match_reference_coder(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 40) for seed in range(30))]
    docs_df = documents(spark, texts)
    is_held_out = expr("nullif(doc_id % 3, 1) = 0")
    scores = (
        score_documents(docs_df, is_held_out, shard_bytes=20_000)
        .orderBy("doc_id")
        .toArrow()
    )
    coder = ReferencePpmCoder(
        [_normalize_text(text) for doc_id, text in enumerate(texts) if doc_id % 3], 4
    )
    expected = [-coder.bits(_normalize_text(text)) * math.log10(2) for text in texts]
    assert scores["score"].to_pylist() == pytest.approx(expected, rel=1e-6)
    held_out_df = docs_df.where("doc_id % 3 = 0").select("doc_id")
    unigram_scores = run_reference_sql(
        UNIGRAM_SCORES, documents=docs_df.select("doc_id", "text"), held_out=held_out_df
    )
    assert_same_rows(
        scores.select(unigram_scores.column_names),
        collect_sorted_tuples(unigram_scores),
    )


def test_scoring_handles_empty_training_set_duplicate_rows_and_empty_input(spark):
    scores_df = score_documents(make_duplicate_and_null_id_rows(spark, "Ab"), lit(True))
    assert_same_rows(scores_df, [(7, True, 2, 0, 0, 0.0, -24 * math.log10(2), 8.0)])
    assert score_documents(documents(spark, []), lit(False)).isEmpty()


def test_identifies_languages_of_held_out_documents(spark, sample):
    predictions = (
        predicted_languages(spark, sample)
        .join(read_corpus_table(spark, sample, "documents"), "doc_id")
        .toPandas()
    )
    assert len(predictions) == 1000 and predictions.score.between(0, 1).all()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.95


@pytest.mark.parametrize("broadcast_grams", [10**6, 0], ids=["broadcast", "in shards"])
def test_language_predictions_match_reference_coder(spark, broadcast_grams):
    training_texts = {
        "aa": "la la land " * 5,
        "bb": generate_text(0, 300),
        "bb-twin": generate_text(0, 300),
    }
    models = fit_language_models(
        create_local_df(
            spark,
            [*training_texts.items(), (None, "la"), ("cc", None)],
            LABELLED_SCHEMA,
        )
    )
    coders = {
        language: ReferencePpmCoder([text], 3)
        for language, text in training_texts.items()
    }
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15"]
    for doc_id, language, score, _ in collect_sorted_tuples(
        identify_languages(documents(spark, texts), models, broadcast_grams)
    ):
        if not any(map(str.isalpha, texts[doc_id] or "")):
            assert (language, score) == ("und", 0)
            continue
        code_lengths = {
            name: coder.bits(texts[doc_id]) for name, coder in coders.items()
        }
        assert language == min(code_lengths, key=code_lengths.get)
        assert score == pytest.approx(
            1
            / sum(
                2 ** (code_lengths[language] - bits) for bits in code_lengths.values()
            ),
            rel=1e-4,
        )
    assert [
        row[:2]
        for row in collect_sorted_tuples(
            identify_languages(
                make_duplicate_and_null_id_rows(spark, "la"), models, broadcast_grams
            )
        )
    ] == [(7, "aa")]
    conflicting_df = make_duplicate_and_null_id_rows(spark, "la").union(
        make_duplicate_and_null_id_rows(spark, "12")
    )
    assert [
        row[:2]
        for row in collect_sorted_tuples(
            identify_languages(conflicting_df, models, broadcast_grams)
        )
    ] == [(7, "aa"), (7, "und")]
    assert identify_languages(documents(spark, []), models, broadcast_grams).isEmpty()


def test_language_is_undetermined_without_training_data(spark):
    models = fit_language_models(create_local_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, ["words"]), models)
    ) == [(0, "und", 0, None)]
