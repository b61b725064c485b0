"""Tests for sequence packing: lossless token ID round trips, BM25 scoring and grouping of similar documents."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storelens.llm.arrays import hash_strings
from storelens.llm.neighbours import Bm25Stats, group_by_lexical_similarity
from storelens.llm.packing import Bm25Index, pack_documents
from storelens.llm.queries import get_default_tokenizer_path, packed_pieces
from storelens.llm.sharing import broadcast_with_code
from storelens.llm.tables import read_corpus_table
from storelens.llm.tokenizing import TextEncoder, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_duplicate_and_null_id_rows,
    generate_text,
)
from tests.support import collect_dicts, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"aZs'.<|1 \n\x1c\x85\xa0̸́ΣİÉéß×я😀",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_default_tokenizer_path())


def _ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def _assert_gapless_and_unpadded(pieces, window):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert all(
        size == window or (size < window and size.bit_count() == 1)
        for size in sequence_lengths.values()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
@example([f"a{chr(code)}, {chr(code)}'s {chr(code) * 2}" for code in range(0x800)])
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_word
    words = split_words(pa.array(texts))
    actual = encoder.encode(
        pa.array(texts), words, hash_strings(words.distinct)
    ).to_pylist()
    assert actual == [_ids(tokenizer, text)[:-1] for text in texts]


def test_sample_pieces_cover_every_token_once(spark, sample, tokenizer):
    expected = {
        row.doc_id: _ids(tokenizer, row.text)
        for row in read_corpus_table(spark, sample, "documents").collect()
    }
    pieces = collect_dicts(packed_pieces(spark, sample))
    token_counts = Counter()
    _assert_gapless_and_unpadded(pieces, 4096)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = expected[piece["doc_id"]], token_counts[piece["doc_id"]]
        checksum = zlib.crc32(
            np.array(token_ids[start : start + piece["length"]], "<u4")
        )
        assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
            start,
            len(token_ids),
            checksum,
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_round_trip_through_packing(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [*EDGE_CASE_TEXTS, *["same text"] * 50]
    pieces = collect_dicts(
        pack_documents(documents(spark, texts), path, window=100, group_bytes=40_000)
    )
    _assert_gapless_and_unpadded(pieces, 100)
    reconstructed = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        reconstructed[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert reconstructed == {
        doc_id: _ids(tokenizer, text) for doc_id, text in enumerate(texts)
    }


def _build_reference_bm25(texts):
    """Return a function that computes BM25 scores for all texts, using the text at a given index as the query."""
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for freqs in term_freqs for term in freqs)
    avg_length = np.mean([freqs.total() for freqs in term_freqs])

    def compute_weight(term, count, length):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return idf * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * length / avg_length))

    weights = [
        {
            term: compute_weight(term, count, freqs.total())
            for term, count in freqs.items()
        }
        for freqs in term_freqs
    ]
    return lambda query_id: [
        sum(
            doc_weights[term]
            for term in term_freqs[query_id].keys() & doc_weights.keys()
        )
        for doc_weights in weights
    ]


def test_scores_match_reference_bm25_with_corpus_wide_statistics(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"{'t' * (rank % 20)}{rank % 300}" for rank in rng.zipf(1.3, size))
        for size in range(160)
    ]
    index = Bm25Index(pa.array(texts[:80]), Bm25Stats.fit(documents(spark, texts)))
    reference_bm25 = _build_reference_bm25(texts)
    for query_id in (0, 3, 79):
        assert index.scores(query_id) == pytest.approx(
            reference_bm25(query_id)[:80], rel=1e-5
        )


@pytest.mark.parametrize("size", [1200, 4800])
def test_groups_documents_with_their_nearest_neighbours(spark, no_broadcast, size):
    rng = random.Random(0)
    common_words = generate_text(-1, 300).split()
    zipf_weights = [1 / rank for rank in range(1, 301)]

    def make_article(topic):
        topic_words = rng.choices(
            [f"{word}{topic}" for word in generate_text(topic, 40).split()],
            zipf_weights[:40],
            k=30,
        )
        return " ".join(
            topic_words
            + rng.choices(common_words, zipf_weights, k=rng.randint(40, 120))
        )

    texts = [make_article(i % (size // 12)) for i in range(size)] + [
        make_article(size)
    ] * (size // 2)
    docs_df = documents(spark, texts).select("doc_id", "text")
    group_by_doc = dict(
        collect_sorted_tuples(
            group_by_lexical_similarity(
                docs_df,
                broadcast_with_code(spark, Bm25Stats.fit(docs_df)),
                group_bytes=100_000,
            )
        )
    )
    reference_bm25 = _build_reference_bm25(texts)
    hits = []
    group_sizes = Counter()
    for query_id in range(0, size, 50):
        neighbour_ids = [
            other_id
            for other_id in np.argsort(reference_bm25(query_id))[::-1].tolist()
            if other_id != query_id
        ][:10]
        hits += [
            group_by_doc[other_id] == group_by_doc[query_id]
            for other_id in neighbour_ids
        ]
    for doc_id, text in enumerate(texts):
        group_sizes[group_by_doc[doc_id]] += len(text)
    assert np.mean(hits) >= 0.9 and max(group_sizes.values()) <= 100_000


def test_most_sequences_contain_a_single_topic(spark):
    rng = random.Random(0)
    topics = [generate_text(seed, 40).split() for seed in range(5)]
    texts = [" ".join(rng.choices(topics[i % 5], k=20)) for i in range(500)]
    topics_by_sequence = defaultdict(set)
    for piece in collect_dicts(
        pack_documents(
            documents(spark, texts), get_default_tokenizer_path(), window=256
        )
    ):
        topics_by_sequence[piece["sequence_id"]].add(piece["doc_id"] % 5)
    assert sum(
        len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()
    ) >= 0.9 * len(topics_by_sequence)


def test_packing_order_in_each_group_matches_greedy_reference(spark, tokenizer):
    rng = random.Random(0)
    topics = [generate_text(seed, 60).split() for seed in range(6)]
    texts = [" ".join(rng.choices(topics[i % 6], k=20 + i)) for i in range(120)]
    pieces = collect_dicts(
        pack_documents(
            documents(spark, texts),
            get_default_tokenizer_path(),
            window=1024,
            group_bytes=20_000,
        )
    )
    reference_bm25 = _build_reference_bm25(texts)
    docs_by_group = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        docs_by_group[piece["sequence_id"] >> 32] += [piece["doc_id"]] * (
            piece["start"] == 0
        )
    assert len(docs_by_group) > 2
    for packed_ids in docs_by_group.values():
        seed, *remaining_ids = sorted(packed_ids)
        expected = [seed]
        sequence_length = len(_ids(tokenizer, texts[seed]))
        while remaining_ids:
            expected.append(max(remaining_ids, key=reference_bm25(seed).__getitem__))
            remaining_ids.remove(expected[-1])
            overflows, sequence_length = divmod(
                sequence_length + len(_ids(tokenizer, texts[expected[-1]])), 1024
            )
            seed = expected[-1] if overflows else seed
        assert packed_ids == expected


def test_packs_duplicate_rows_once_and_handles_empty_input(spark):
    [piece] = collect_dicts(
        pack_documents(
            make_duplicate_and_null_id_rows(spark, None), get_default_tokenizer_path()
        )
    )
    assert (piece["doc_id"], piece["ids"]) == (7, b"\2\0\0\0")
    assert pack_documents(documents(spark, []), get_default_tokenizer_path()).isEmpty()
