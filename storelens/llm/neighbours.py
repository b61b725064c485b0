"""Corpus-wide BM25 scoring, and size-bounded grouping that co-locates each document with its nearest neighbours.

Each document is added to a term-partitioned inverted index under its highest-weighted terms, and queries the index
with the same terms. A term's posting list is pruned to its highest-weighted documents (Büttcher and Clarke, "A
Document-Centric Approach to Static Index Pruning", 2006), so the work per document does not grow with the corpus.
Among the candidates that score close to its best match, a document links to the one with the lowest id, so documents
on the same topic converge on a few neighbours. The links form trees, which are sorted by their root's most frequent
term to keep each language or text type together, and then split into groups.

This finds neighbours that share distinctive terms: documents with the same topic or names, and duplicates.
It does not find the best match among many documents that are all about equally unrelated.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, row_number

from storelens.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    split_batches,
)
from storelens.llm.components import find_connected_components
from storelens.llm.scratch import Scratch
from storelens.llm.term_sort import TermPointers
from storelens.operators.frames import materialize
from storelens.operators.joins import balanced_join
from storelens.operators.running import assign_range_slices, with_exclusive_running_sum

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
MAX_GROUP_BYTES = 4 << 20
# Number of terms indexed and queried per document, and number of candidates returned per term.
KEY_TERMS, ANSWERS = 8, 3
# Minimum fraction of the best score that a candidate needs to be eligible as a neighbour.
_NEAR_BEST_RATIO = 1 / 3

# Each posting is packed into one integer sort key: term hash in the high bits, row index in the low bits.
_TERM_BITS, _ROW_BITS = 40, 24
_SLOT_BITS, _PART_SLOTS = 22, 1 << 14
_BATCH_BYTES = 1 << 20
# Per-row overhead added to the text size, so that groups of empty texts are also bounded.
_ROW_BYTES = 128


class Postings(NamedTuple):
    """Postings for a batch of texts, sorted by term hash. Terms are alphanumeric runs, ignoring ASCII case."""

    terms: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Postings:
        pointers = TermPointers(texts, digits=True)
        lengths = np.diff(pointers.offsets)
        packed_keys = pointers.hashes() >> _ROW_BITS << _ROW_BITS | np.repeat(
            np.arange(len(texts), dtype=np.uint64), lengths
        )
        packed_keys.sort()
        offsets = run_offsets(packed_keys)
        packed_keys = packed_keys[offsets[:-1]]
        return cls(
            (packed_keys >> _ROW_BITS).view("i8"),
            (packed_keys & (1 << _ROW_BITS) - 1).view("i8"),
            np.diff(offsets),
            lengths,
        )

    def slots(self) -> np.ndarray:
        return self.terms >> _TERM_BITS - _SLOT_BITS

    def commonest(self) -> np.ndarray:
        """Return the hash of each text's most frequent term, or 0 if it has no terms."""
        max_keys = np.zeros(len(self.lengths), np.int64)
        np.maximum.at(
            max_keys,
            self.rows,
            np.minimum(self.counts, 1 << 20) << _TERM_BITS | self.terms,
        )
        return max_keys & (1 << _TERM_BITS) - 1


class Bm25Stats(NamedTuple):
    """BM25 corpus statistics. Document frequencies use a fixed number of hash slots, capping their size at 16 MB."""

    holders: np.ndarray
    documents: int
    mean_length: float

    @classmethod
    def fit(cls, texts: DataFrame) -> Bm25Stats:
        """Fit on all rows of a non-null ``text`` column. Two extra slots hold the row count and total term count."""

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((1 << _SLOT_BITS) + 2, np.int64)
            for batch in split_batches(batches, _BATCH_BYTES):
                postings = Postings.of(batch["text"])
                np.add.at(counts, postings.slots(), 1)
                counts[-2:] += len(batch), postings.lengths.sum()
            used_slots = np.flatnonzero(counts)
            part_offsets = run_offsets(used_slots // _PART_SLOTS)
            packed_counts = to_binary_array(
                np.column_stack([used_slots % _PART_SLOTS, counts[used_slots]]),
                part_offsets,
            )
            yield pa.record_batch(
                {
                    "part": used_slots[part_offsets[:-1]] // _PART_SLOTS,
                    "counts": packed_counts,
                }
            )

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(_PART_SLOTS)
            for batch in batches:
                sums += np.bincount(
                    *to_byte_buffer(batch["counts"])[0].view(np.int64).reshape(-1, 2).T,
                    _PART_SLOTS,
                )
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "counts": [sums.astype(np.float32).tobytes()],
                }
            )

        schema = "part bigint, counts binary"
        totals = np.zeros((1 << _SLOT_BITS) + _PART_SLOTS, np.float32)
        counts_by_part = (
            texts.select("text")
            .mapInArrow(compute_partial_counts, schema)
            .groupBy("part")
            .applyInArrow(merge_counts, schema)
        )
        for part, sums in counts_by_part.collect():
            totals.reshape(-1, _PART_SLOTS)[part] = np.frombuffer(sums, np.float32)
        totals = totals[: (1 << _SLOT_BITS) + 2]
        num_docs, num_terms = np.maximum(totals[-2:], 1).tolist()
        return cls(
            np.minimum(totals[:-2], num_docs), int(num_docs), num_terms / num_docs
        )

    def weights(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its document's BM25 score for a query containing its term."""
        idf = np.log((self.documents + 1) / (self.holders[postings.slots()] + 0.5))
        length_norm = K1 * (1 - B + B * postings.lengths / self.mean_length)
        return (
            idf
            * postings.counts
            * (K1 + 1)
            / (postings.counts + length_norm[postings.rows])
        )

    def key_postings(self, postings: Postings, top_k: int) -> pa.ListArray:
        """Return each text's top ``(term, weight)`` pairs among terms shared with other texts. Ties go to the lower hash."""
        shared_idx = np.flatnonzero(self.holders[postings.slots()] > 1)
        rows = postings.rows[shared_idx]
        weights = self.weights(postings)[shared_idx].astype(np.float32)
        # The high bits of non-negative floats sort in the same order as the floats themselves.
        desc_weight_key = 0xFFFF - (weights.view(np.int32) >> 15).astype(np.int64)
        index_bits = len(shared_idx).bit_length()
        sorted_keys = np.sort(
            (rows << 16 | desc_weight_key) << index_bits | np.arange(len(shared_idx))
        )
        terms_per_row = np.bincount(rows, minlength=len(postings.lengths))
        top_idx = (
            sorted_keys[
                concat_ranges(
                    sizes_to_offsets(terms_per_row)[:-1],
                    np.minimum(terms_per_row, top_k),
                )
            ]
            & (1 << index_bits) - 1
        )
        entries = pa.StructArray.from_arrays(
            [postings.terms[shared_idx[top_idx]], weights[top_idx]], ["term", "weight"]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.minimum(terms_per_row, top_k)), entries
        )


def group_by_lexical_similarity(
    texts: DataFrame,
    bm25: Broadcast[Bm25Stats],
    group_bytes: int = MAX_GROUP_BYTES,
    terms_per_doc: int = KEY_TERMS,
    candidates_per_term: int = ANSWERS,
) -> DataFrame:
    """Map non-null ``(doc_id, text)`` rows to ``(doc_id, group)``. A group exceeds ``group_bytes`` by at most one text."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            postings = Postings.of(batch["text"])
            features = batch.drop_columns("text").append_column(
                "kind", pa.array(postings.commonest())
            )
            yield features.append_column(
                "keys", bm25.value.key_postings(postings, terms_per_doc)
            )

    texts_with_size = texts.selectExpr(
        "doc_id", f"bigint(octet_length(text)) + {_ROW_BYTES} AS bytes", "text"
    )
    schema = "doc_id bigint, bytes bigint, kind bigint, keys array<struct<term: bigint, weight: float>>"
    with Scratch(texts.sparkSession) as scratch:
        indexed = scratch.store(texts_with_size.mapInArrow(index_batches, schema))
        edges = scratch.store(
            _links(indexed.selectExpr("doc_id", "inline(keys)"), candidates_per_term)
        )
        roots = find_connected_components(scratch, edges.toDF("a", "b")).toDF(
            "doc_id", "root"
        )
        nodes = scratch.store(
            indexed.groupBy("doc_id").agg(
                *(F.max(name).alias(name) for name in ("bytes", "kind"))
            )
        )
        joined = (
            nodes.drop("kind")
            .join(edges, "doc_id", "left")
            .join(roots, "doc_id", "left")
        )
        nodes_with_root = scratch.store(
            joined.withColumn("root", coalesce("root", "doc_id"))
        )
        trees = scratch.store(
            balanced_join(
                nodes_with_root, nodes.selectExpr("doc_id AS root", "kind"), ["root"]
            )
        )
        order_by = ["kind", "root", "neighbour", "doc_id"]
        byte_offsets = with_exclusive_running_sum(
            assign_range_slices(trees, order_by), "start", "bytes", [], order_by
        )
        return materialize(
            byte_offsets.selectExpr("doc_id", f"start div {group_bytes} AS group")
        )


def _links(postings: DataFrame, candidates_per_term: int) -> DataFrame:
    """Return ``(doc_id, neighbour)`` edges. Each term's candidates are pruned before the shuffle to avoid skew from duplicates."""
    rank = row_number().over(
        Window.partitionBy("term").orderBy(desc("weight"), "doc_id")
    )
    top_candidates = (
        postings.withColumn("place", rank)
        .filter(col("place") <= candidates_per_term)
        .groupBy("term")
        .agg(expr("collect_list(struct(doc_id AS neighbour, weight)) AS answers"))
        .filter("size(answers) > 1")
    )
    return (
        balanced_join(postings.drop("weight"), materialize(top_candidates), ["term"])
        .repartition("doc_id")
        .selectExpr("doc_id", "inline(answers)")
        .filter("neighbour <> doc_id")
        .groupBy("doc_id", "neighbour")
        .agg(F.sum("weight").alias("score"))
        .withColumn("best", expr("max(score) OVER (PARTITION BY doc_id)"))
        .filter(col("score") >= _NEAR_BEST_RATIO * col("best"))
        .groupBy("doc_id")
        .agg(F.min("neighbour").alias("neighbour"))
    )
