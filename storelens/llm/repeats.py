"""Exact substring deduplication using a sparse suffix array that is sorted per bucket.

Shuffling one suffix per byte would move hundreds of times the corpus size. Instead, each fixed-length window picks a
content-defined anchor (a minimizer): its short substring with the smallest hash. Identical windows pick the same anchor
at the same offset. Adjacent windows usually share an anchor and form one piece, shuffled only if the anchor repeats.

Pieces are bucketed by anchor. Each bucket runs a deep-shallow sort on the suffixes that start at its anchors and on the
reversed prefixes that end there. Two windows are equal if their pieces share a long enough common prefix in both
orders. Hashes are used only for routing: every removal is verified by comparing bytes.

To handle skew, a hot anchor (one too frequent for a single task) is replaced by the hashes of its individual windows,
which each shard deduplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from storelens.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from storelens.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from storelens.llm.string_sort import sort_strings

MIN_REPEAT_BYTES = 200
HOT_ANCHOR_THRESHOLD = 4096
_HASH_BASE = 0x9E3779B97F4A7C15
_HASHED_AT_ONCE = 1 << 15
_PIECES_AT_ONCE = 1 << 15
_SPANS_SCHEMA = "shard int, start bigint, windows bigint"
# A null context marks a span already known to repeat. A null start marks a row used only to match other rows.
_PIECES_SCHEMA = f"key bigint, {_SPANS_SCHEMA}, lead bigint, context binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, length: bigint>>, kept binary"


class _AnchoredPieces(NamedTuple):
    """Runs of windows sharing an anchor, ``leads`` bytes into the first window. ``starts`` are shard byte offsets."""

    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray

    def take(self, selection: np.ndarray | slice) -> _AnchoredPieces:
        return _AnchoredPieces(*(column[selection] for column in self))

    def flags(self, shard: Shard, topic: str) -> np.ndarray:
        unique_keys, key_indices = np.unique(self.keys, return_inverse=True)
        return shard.reply(topic, unique_keys, bool)[key_indices]


def remove_repeated_substrings(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    crowded: int = HOT_ANCHOR_THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones; substrings never span documents. Returns, per ``doc_id``,
    the UTF-8 size ``n_bytes``, the maximal ``removed`` spans as ``(start, length)``, and the ``kept`` bytes, which may
    be cut mid-character. Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    first text in byte order. Long texts are never truncated, and an empty input returns no rows. ``crowded`` (the hot
    anchor threshold) and ``shard_bytes`` bound task memory and do not affect the result.
    """
    if length < 2:
        raise ValueError("A repeat has at least two bytes")
    shards = ShardedCorpus(documents, shard_bytes=shard_bytes)

    def count_anchors(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_build_anchored_pieces(shard, length).keys, return_counts=True)

    def count_shuffle_keys(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_split_hot_anchors(shard, length).keys, return_counts=True)

    hot_flags = shards.census(count_anchors, width=5).totals(
        lambda totals: totals > crowded
    )
    duplicate_flags = shards.census(
        count_shuffle_keys, width=5, crowded=hot_flags
    ).totals(lambda totals: totals > 1)
    pieces = shards.map(
        partial(_find_candidates, length=length),
        _PIECES_SCHEMA,
        crowded=hot_flags,
        twice=duplicate_flags,
    )
    spans = (
        pieces.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_find_repeated_spans, length=length), _SPANS_SCHEMA)
    )
    return shards.map(
        partial(_remove_spans, length=length), _RESULT_SCHEMA, spans=spans
    )


def _anchor_bytes(length: int) -> int:
    return (2 * length + 4) // 5


def _rolling_hashes(
    data: np.ndarray, width: int, overlap: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield polynomial hashes of all ``width``-byte substrings in cache-sized chunks, each with its start offset."""
    size = _HASHED_AT_ONCE + overlap + width
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    prefix_sums = np.zeros(size, np.uint64)
    for offset in range(0, len(data) - width - overlap + 1, _HASHED_AT_ONCE):
        chunk = data[offset : offset + size - 1]
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        count = len(chunk) - width + 1
        yield offset, (
            prefix_sums[width : width + count] - prefix_sums[:count]
        ) * inverses[:count]


def _build_anchored_pieces(shard: Shard, length: int) -> _AnchoredPieces:
    data, doc_offsets = to_byte_buffer(shard.rows["text"])
    num_candidates = length - _anchor_bytes(length) + 1
    chunks = [(np.empty(0, np.uint64), *np.empty((3, 0), np.int64))]
    for offset, hashes in _rolling_hashes(
        data, _anchor_bytes(length), overlap=num_candidates - 1
    ):
        # Pack the position into the low 32 bits, so that the sliding minimum breaks ties by leftmost position.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, num_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        runs = run_offsets(minima)
        anchors = (minima[runs[:-1]] & 0xFFFFFFFF).astype(np.int64)
        chunks.append(
            (hashes[anchors], offset + anchors, offset + runs[:-1], offset + runs[1:])
        )
    hashes, anchors, starts, ends = map(np.concatenate, zip(*chunks))
    doc_indices = np.searchsorted(doc_offsets, anchors, side="right") - 1
    starts = np.maximum(starts, doc_offsets[doc_indices])
    ends = np.minimum(ends, doc_offsets[doc_indices + 1] - length + 1)
    return _AnchoredPieces(mix64(hashes), starts, ends - starts, anchors - starts).take(
        ends > starts
    )


def _split_hot_anchors(shard: Shard, length: int) -> _AnchoredPieces:
    """Return the shard's pieces, splitting those with hot anchors into single windows keyed by their content hash."""
    pieces = _build_anchored_pieces(shard, length)
    is_hot = pieces.flags(shard, "crowded")
    if not is_hot.any():
        return pieces
    hot_pieces = pieces.take(is_hot)
    starts = concat_ranges(hot_pieces.starts, hot_pieces.windows)
    keys = np.concatenate(
        [
            hashes[
                starts[slice(*np.searchsorted(starts, [offset, offset + len(hashes)]))]
                - offset
            ]
            for offset, hashes in _rolling_hashes(
                to_byte_buffer(shard.rows["text"])[0], length
            )
        ]
    )
    anchor_offsets = (
        np.repeat(hot_pieces.starts + hot_pieces.leads, hot_pieces.windows) - starts
    )
    single_windows = _AnchoredPieces(
        mix64(keys), starts, np.ones_like(starts), anchor_offsets
    )
    return _AnchoredPieces(
        *map(np.concatenate, zip(pieces.take(~is_hot), single_windows))
    )


def _find_candidates(shard: Shard, length: int) -> dict:
    """Return pieces with a repeated key and their bytes. Duplicates are emitted once and all become known spans."""
    pieces = _split_hot_anchors(shard, length)
    pieces = pieces.take(pieces.flags(shard, "twice"))
    pieces = pieces.take(np.argsort(pieces.keys))
    margin = length - _anchor_bytes(length)
    context_view = sliding_window_view(
        np.pad(to_byte_buffer(shard.rows["text"])[0], (margin, length)), margin + length
    )
    columns = np.arange(margin + length, dtype=np.int32)
    is_repeated = np.zeros(len(pieces.keys), bool)
    emit_indices = [np.empty(0, np.int64)]
    contexts = []
    for offset in range(0, len(pieces.keys), _PIECES_AT_ONCE):
        batch = pieces.take(slice(offset, offset + _PIECES_AT_ONCE))
        begins = (margin - batch.leads).astype(np.int32)[:, None]
        ends = begins + (batch.windows + length - 1).astype(np.int32)[:, None]
        # Append the bounds to the bytes, so that masked bytes are not mistaken for real zeros.
        rows = np.hstack(
            [
                context_view[batch.starts + batch.leads],
                begins.view(np.uint8),
                ends.view(np.uint8),
            ]
        )
        rows[:, : len(columns)] *= (columns >= begins) & (columns < ends)
        encoded = pc.dictionary_encode(to_binary_array(rows))
        _, first_indices, counts = np.unique(
            encoded.indices.to_numpy(), return_index=True, return_counts=True
        )
        is_repeated[offset : offset + len(rows)] = (counts > 1)[
            encoded.indices.to_numpy()
        ]
        emit_indices.append(offset + first_indices)
        contexts.append(encoded.dictionary)
    emit_indices = np.concatenate(emit_indices)
    starts, ends = _merge_intervals(
        pieces.starts[is_repeated], (pieces.starts + pieces.windows)[is_repeated]
    )
    shuffle_keys = mix64(starts.astype(np.uint64) + np.uint64(shard.number << 32))
    known_spans = _AnchoredPieces(
        shuffle_keys, starts, ends - starts, np.zeros_like(starts)
    )
    rows = _AnchoredPieces(
        *map(np.concatenate, zip(pieces.take(emit_indices), known_spans))
    )
    return {
        "key": rows.keys.view(np.int64),
        "shard": np.full(len(rows.keys), shard.number),
        "start": pa.array(
            rows.starts, mask=np.pad(is_repeated[emit_indices], (0, len(starts)))
        ),
        "windows": rows.windows,
        "lead": rows.leads,
        "context": pa.chunked_array([*contexts, pa.nulls(len(starts), pa.binary())]),
    }


def _find_repeated_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows. Input rows must be sorted by key."""
    for bucket in _rebatch_by_key(batches):
        yield from bucket.filter(pc.field("context").is_null()).select(
            ["shard", "start", "windows"]
        ).to_batches()
        pieces = bucket.filter(pc.field("context").is_valid())
        if pieces.num_rows:
            yield _find_repeated_windows(pieces, length)


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows into moderately sized tables, keeping the distinct pieces of each key in the same table."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _PIECES_AT_ONCE:
            rows = pa.Table.from_batches(buffered)
            last_key_start = run_offsets(rows["key"].to_numpy())[-2]
            carryover, known_spans = _cap_duplicate_pieces(rows.slice(last_key_start))
            yield from (rows.slice(0, last_key_start), known_spans)
            buffered = carryover.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _cap_duplicate_pieces(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return up to two copies of each piece and the rest as known spans, bounding memory if every shard emits it."""
    context_ids = pc.dictionary_encode(
        pieces["context"].combine_chunks(), "encode"
    ).indices.to_numpy()
    order = np.argsort(context_ids, kind="stable")
    copy_rank = np.arange(len(order)) - np.searchsorted(
        context_ids[order], context_ids[order]
    )
    known_spans = (
        pieces.take(order[copy_rank > 1])
        .filter(pc.field("start").is_valid())
        .drop_columns("context")
    )
    return pieces.take(order[copy_rank <= 1]), known_spans.append_column(
        "context", pa.nulls(len(known_spans), pa.binary())
    )


def _find_repeated_windows(pieces: pa.Table, length: int) -> pa.RecordBatch:
    anchor_length = _anchor_bytes(length)
    margin = length - _anchor_bytes(length)
    encoded = pc.dictionary_encode(pieces["context"].combine_chunks())
    context_ids = encoded.indices.to_numpy()
    _, first_indices, copy_counts = np.unique(
        context_ids, return_index=True, return_counts=True
    )
    contexts = to_byte_buffer(encoded.dictionary)[0].reshape(len(first_indices), -1)
    begins = margin - pieces["lead"].to_numpy()
    ends = begins + pieces["windows"].to_numpy()
    # Column c represents the window that starts at byte c of a context.
    has_window = (np.arange(margin + 1)[:, None] >= begins[first_indices]) & (
        np.arange(margin + 1)[:, None] < ends[first_indices]
    )

    forward_order, forward_lcp = sort_strings(contexts[:, margin : margin + length])
    backward_order, backward_lcp = sort_strings(
        np.ascontiguousarray(contexts[:, length - 1 :: -1])
    )
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)
    is_repeated = has_window & (copy_counts > 1)
    for column in range(margin + 1):
        candidates = np.flatnonzero(has_window[column])
        suffix_groups = np.cumsum(forward_lcp < anchor_length + column)[
            forward_rank[candidates]
        ]
        prefix_groups = np.cumsum(backward_lcp < length - column)[
            backward_rank[candidates]
        ]
        _, group_ids, counts = np.unique(
            suffix_groups << 32 | prefix_groups, return_inverse=True, return_counts=True
        )
        is_repeated[column, candidates[counts[group_ids] > 1]] = True

    rows_with_start = np.flatnonzero(pieces["start"].is_valid().to_numpy())
    rows, edges = np.nonzero(
        np.diff(np.pad(is_repeated.T, ((0, 0), (1, 1))), axis=1)[
            context_ids[rows_with_start]
        ]
    )
    rows = rows_with_start[rows[::2]]
    run_starts = edges[::2]
    run_ends = edges[1::2]
    starts = pieces["start"].take(rows).to_numpy() + run_starts - begins[rows]
    return pa.record_batch(
        {
            "shard": pieces["shard"].to_numpy()[rows],
            "start": starts,
            "windows": run_ends - run_starts,
        }
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def _remove_spans(shard: Shard, length: int) -> dict:
    data, doc_offsets = to_byte_buffer(shard.rows["text"])
    starts = shard.replies["start"].to_numpy()
    windows = shard.replies["windows"].to_numpy()
    # Shift by one position per document, so that spans in adjacent documents are not merged.
    starts = starts + np.searchsorted(doc_offsets, starts, side="right") - 1
    starts, ends = _merge_intervals(starts, starts + windows + length - 1)
    list_offsets = np.searchsorted(starts, doc_offsets + np.arange(len(doc_offsets)))
    doc_indices = np.repeat(np.arange(shard.rows.num_rows), np.diff(list_offsets))
    starts, sizes = starts - doc_indices, ends - starts
    edges = np.column_stack([starts, starts + sizes]).ravel()
    keep_mask = np.repeat(
        np.arange(len(edges) + 1) % 2 == 0, np.diff(edges, prepend=0, append=len(data))
    )
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indices], sizes], ["start", "length"]
    )
    return {
        "doc_id": shard.rows["doc_id"],
        "n_bytes": np.diff(doc_offsets),
        "removed": pa.ListArray.from_arrays(list_offsets, spans),
        "kept": to_binary_array(
            data[keep_mask], doc_offsets - sizes_to_offsets(sizes)[list_offsets]
        ),
    }
