"""Sequence packing by lexical retrieval: each training sequence is filled with documents similar to its first one.

A seed document is used as the query, and its highest-scoring unused BM25 neighbours fill the window in turn
(Staniszewski et al., "Structured Packing in LLM Training", 2023). The document that overflows is split, and its
remainder seeds the next window, so no padding is needed.

Tracking unused documents requires task-local state. The corpus is therefore first partitioned by topic (see
``neighbours``), and each group is then indexed on all its terms and packed by a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from storelens.llm.arrays import (
    to_binary_array,
    hash_strings,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from storelens.llm.columns import null_to_empty
from storelens.llm.neighbours import (
    MAX_GROUP_BYTES,
    Bm25Stats,
    Postings,
    group_by_lexical_similarity,
)
from storelens.llm.sharing import broadcast_with_code
from storelens.llm.tokenizing import TextEncoder, split_words

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
# A term's postings are stored as a dense row if its document frequency exceeds the group size divided by this value.
_DENSE_TERM_DIVISOR = 16
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Bm25Index:
    """In-memory inverted index with a precomputed BM25 weight for each posting."""

    def __init__(self, texts: pa.Array, bm25: Bm25Stats):
        postings = Postings.of(texts)
        self._size = len(texts)
        self._documents = postings.rows
        self._weights = bm25.weights(postings)
        self._starts = run_offsets(postings.terms)
        self._holders = np.diff(self._starts)
        term_ids = np.repeat(np.arange(len(self._holders)), self._holders)
        is_common = self._holders * _DENSE_TERM_DIVISOR > self._size
        is_dense = is_common[term_ids]
        self._rows = np.where(is_common, np.cumsum(is_common) - 1, -1)
        self._dense = np.zeros((is_common.sum(), self._size), np.float32)
        self._dense[self._rows[term_ids[is_dense]], self._documents[is_dense]] = (
            self._weights[is_dense]
        )
        self._terms = np.sort(self._documents << 32 | term_ids) & 0xFFFFFFFF
        self._term_offsets = sizes_to_offsets(
            np.bincount(self._documents, minlength=self._size)
        )

    def scores(self, seed_idx: int) -> np.ndarray:
        """Score every document against a query made of the seed document's distinct terms."""
        query_terms = self._terms[
            self._term_offsets[seed_idx] : self._term_offsets[seed_idx + 1]
        ]
        dense_rows = self._rows[query_terms]
        sparse_terms = query_terms[dense_rows < 0]
        posting_idx = concat_ranges(
            self._starts[sparse_terms], self._holders[sparse_terms]
        )
        sparse_scores = np.bincount(
            self._documents[posting_idx], self._weights[posting_idx], self._size
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Pack each document's token ids, followed by ``eos_token_id``, into sequences. Return one row per document piece.

    Columns: ``doc_id``; the piece's ``start`` and ``length`` within the document's ``doc_tokens``; ``sequence_id``
    (unique but not consecutive) and the ``offset`` in that sequence; ``ids`` as little-endian uint32 values. Sequences
    have ``window`` tokens, except that a group's remainder is split into power-of-two lengths, which need no padding.

    Null text is treated as empty and yields only the EOS token. Long texts span as many sequences as needed. Ties
    between neighbours go to the lower id. Rows with a null id are dropped. Rows with duplicate ids all count towards
    the BM25 statistics, but only the first text in byte order is packed. Empty input produces no rows.
    """
    if window < 1:
        raise ValueError("A window has at least one token")
    texts = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).dropna()
    encoder = broadcast_with_code(documents.sparkSession, TextEncoder(tokenizer_file))
    bm25 = broadcast_with_code(documents.sparkSession, Bm25Stats.fit(texts))

    def pack_group(group: pa.Table) -> pa.Table:
        [batch] = group.sort_by("doc_id").combine_chunks().to_batches()
        words = split_words(batch["text"])
        token_ids = encoder.value.encode(
            batch["text"], words, hash_strings(words.distinct)
        )
        # Release memory freed during tokenization; Arrow's pool would otherwise withhold it from the NumPy index.
        pa.default_memory_pool().release_unused()
        lengths = np.diff(token_ids.offsets.to_numpy()).astype(np.int64) + 1
        order = compute_retrieval_order(
            Bm25Index(batch["text"], bm25.value), lengths, window
        )
        pieces = _split_into_pieces(
            batch["doc_id"].take(order),
            lengths[order],
            batch["group"][0].as_py(),
            window,
        )
        return _with_token_ids(pieces, token_ids, eos_token_id)

    deduplicated = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    return (
        deduplicated.join(
            group_by_lexical_similarity(texts, bm25, group_bytes), "doc_id"
        )
        .groupBy("group")
        .applyInArrow(pack_group, _PIECES_SCHEMA)
    )


def compute_retrieval_order(
    index: Bm25Index, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return document indices in greedy packing order. The document that completes a window becomes the next seed."""
    is_used, order = np.zeros(len(lengths), bool), []
    scores = np.zeros(len(lengths))
    tokens_in_window = 0
    for _ in lengths:
        best_idx = int(scores.argmax())
        is_used[best_idx] = True
        order.append(best_idx)
        tokens_in_window += int(lengths[best_idx])
        if tokens_in_window >= window or len(order) == 1:
            scores = np.where(is_used, -1.0, index.scores(best_idx))
            tokens_in_window = tokens_in_window % window
        scores[best_idx] = -1
    return np.array(order)


def _split_into_pieces(
    doc_ids: pa.Array, lengths: np.ndarray, group_id: int, window: int
) -> pa.Table:
    """Split the documents, concatenated in the given order, at sequence boundaries."""
    doc_offsets = sizes_to_offsets(lengths)
    num_full_windows, remainder = divmod(int(doc_offsets[-1]), window)
    tail_lengths = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    seq_offsets = sizes_to_offsets(np.array([window] * num_full_windows + tail_lengths))
    boundaries = np.union1d(doc_offsets, seq_offsets)
    doc_idx, seq_idx = (
        np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        for offsets in (doc_offsets, seq_offsets)
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": boundaries[:-1] - doc_offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[doc_idx],
            "sequence_id": group_id << 32 | seq_idx,
            "offset": boundaries[:-1] - seq_offsets[seq_idx],
        }
    )


def _with_token_ids(
    pieces: pa.Table, token_ids: pa.ListArray, eos_token_id: int
) -> pa.Table:
    """Add an ``ids`` column with the token ids of each document piece in a group."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    token_stream = np.insert(
        token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:], eos_token_id
    ).astype("<u4", copy=False)
    return pieces.append_column(
        "ids",
        to_binary_array(token_stream, sizes_to_offsets(pieces["length"].to_numpy())),
    )
