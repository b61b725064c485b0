"""Count terms by sorting pointers into the text buffer, without allocating a string per occurrence.

The sort is multikey quicksort (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings", 1997) with
eight-byte keys. It is stable, so the pointers within a run of equal terms stay in document order.
"""

from __future__ import annotations

import string
from itertools import groupby

import numpy as np
import pyarrow as pa

from storelens.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)

_KEY_BYTES = 8
# Few terms are still tied at this depth, so they are compared as full strings instead of key by key.
_MAX_SORT_DEPTH = 64
# Translation tables, without and with digits, that lowercase A-Z and map non-term bytes to 0.
_TERM_BYTE_TABLES = [
    bytes(
        code if code > 127 or chr(code) in alphabet else 0 for code in range(256)
    ).lower()
    for alphabet in (string.ascii_letters, string.ascii_letters + string.digits)
]
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * length) for length in range(_KEY_BYTES + 1)], np.uint64
)


class TermPointers:
    """Term positions (``starts``) in a shared text buffer. The terms of text i begin at index ``offsets[i]``."""

    def __init__(self, texts: pa.Array, digits: bool = False):
        raw, text_offsets = to_byte_buffer(texts)
        self._data = np.frombuffer(
            raw.tobytes().translate(_TERM_BYTE_TABLES[digits]) + bytes(_KEY_BYTES),
            np.uint8,
        )
        self._keys = np.ndarray(len(raw) + 1, ">u8", self._data, strides=1)
        is_term_byte = self._data[: len(raw)] > 0
        continues_term = np.zeros(len(raw) + 1, bool)
        continues_term[1:-1] = is_term_byte[1:] & is_term_byte[:-1]
        continues_term[text_offsets] = False
        self.starts = np.flatnonzero(is_term_byte & ~continues_term[:-1])
        self.lengths = (
            np.flatnonzero(is_term_byte & ~continues_term[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def spell(self, pointers: np.ndarray) -> pa.Array:
        lengths = self.lengths[pointers]
        return to_binary_array(
            self._data[concat_ranges(self.starts[pointers], lengths)],
            sizes_to_offsets(lengths),
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full term."""
        hashes = self._key(slice(None), 0)
        long_terms = np.flatnonzero(self.lengths > _KEY_BYTES)
        n_extra_keys = (self.lengths[long_terms] - 1) // _KEY_BYTES
        depths = _KEY_BYTES * concat_ranges(np.ones_like(n_extra_keys), n_extra_keys)
        keys = mix64(
            self._key(np.repeat(long_terms, n_extra_keys), depths)
            + depths.view(np.uint64)
        )
        hashes[long_terms] += np.add.reduceat(keys, sizes_to_offsets(n_extra_keys)[:-1])
        return mix64(hashes)

    def sort(self, segment_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the pointers within each segment. Return their order and a mask of where each run of equal terms starts.

        Each iteration three-way partitions all unsorted ranges at once. Terms equal to the pivot advance to the next
        key. Unsorted ranges are stored contiguously in arbitrary order, each with its start position in the output.
        """
        pointers = np.arange(len(self.starts))
        rng = np.random.default_rng(0)
        order = np.empty_like(pointers)
        is_run_start = np.zeros(len(pointers), bool)
        keys, (range_starts, sizes) = self._key(pointers, 0), (
            segment_offsets[:-1],
            np.diff(segment_offsets),
        )
        depths = np.zeros_like(sizes)
        while len(pointers):
            range_starts = range_starts[sizes > 0]
            depths = depths[sizes > 0]
            sizes = sizes[sizes > 0]
            offsets = sizes_to_offsets(sizes)
            pivots = keys[offsets[:-1] + rng.integers(sizes)]
            term_pivots = np.repeat(pivots, sizes)
            below, equal, above = (
                np.flatnonzero(mask)
                for mask in (
                    keys < term_pivots,
                    keys == term_pivots,
                    keys > term_pivots,
                )
            )
            n_below, n_equal = (
                np.diff(np.searchsorted(indices, offsets)) for indices in (below, equal)
            )
            equal_starts = range_starts + n_below
            tied = pointers[equal]

            # A key that ends in a zero byte contains the end of its term.
            is_sorted = (pivots & 0xFF == 0) | (n_equal == 1)
            is_done = is_sorted | (depths >= _MAX_SORT_DEPTH)
            emit_mask = np.repeat(is_done, n_equal)
            order[concat_ranges(equal_starts[is_done], n_equal[is_done])] = tied[
                emit_mask
            ]
            is_run_start[equal_starts] = True
            for start, size in zip(
                equal_starts[is_done & ~is_sorted], n_equal[is_done & ~is_sorted]
            ):
                self._sort_whole(
                    order[start : start + size], is_run_start[start : start + size]
                )

            pending = tied[~emit_mask]
            n_pending = np.where(is_done, 0, n_equal)
            next_keys = self._key(pending, np.repeat(depths + _KEY_BYTES, n_pending))
            keys = np.concatenate([keys[below], keys[above], next_keys])
            pointers = np.concatenate([pointers[below], pointers[above], pending])
            range_starts = np.concatenate(
                [range_starts, equal_starts + n_equal, equal_starts]
            )
            sizes = np.concatenate([n_below, sizes - n_below - n_equal, n_pending])
            depths = np.concatenate([depths, depths, depths + _KEY_BYTES])
        return order, is_run_start

    def _key(
        self, pointers: np.ndarray | slice, depths: np.ndarray | int
    ) -> np.ndarray:
        key_lengths = np.minimum(self.lengths[pointers] - depths, _KEY_BYTES)
        return self._keys[self.starts[pointers] + depths] & _PREFIX_MASKS[key_lengths]

    def _sort_whole(self, pointers: np.ndarray, is_run_start: np.ndarray) -> None:
        pairs = sorted(
            zip(self.spell(pointers).cast(pa.binary()).to_pylist(), pointers.tolist())
        )
        pointers[:] = [pointer for _, pointer in pairs]
        is_run_start[
            sizes_to_offsets(
                [len(list(run)) for _, run in groupby(term for term, _ in pairs)]
            )[:-1]
        ] = True


def count_terms(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return term and document frequencies as ``(lang, source, term, occurrences, documents)``.

    The input must have non-null ``lang``, ``source`` and ``text`` columns.
    """
    shard = shard.sort_by([("lang", "ascending"), ("source", "ascending")])
    lang_ids, source_ids = (
        shard[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    pointers = TermPointers(shard["text"])
    group_offsets = run_offsets(lang_ids, source_ids)
    order, is_new_term = pointers.sort(pointers.offsets[run_offsets(lang_ids)])

    row_indices = np.repeat(
        np.arange(len(shard), dtype=np.int32), np.diff(pointers.offsets)
    )[order]
    group_starts = np.repeat(
        group_offsets[:-1].astype(np.int32), np.diff(group_offsets)
    )[row_indices]
    run_starts = np.flatnonzero(is_new_term | (np.diff(group_starts, prepend=0) != 0))
    is_new_document = is_new_term | (np.diff(row_indices, prepend=0) != 0)
    counts = {
        "term": pointers.spell(order[run_starts]),
        "occurrences": np.diff(run_starts, append=len(order)),
        "documents": np.add.reduceat(is_new_document, run_starts, dtype=np.int64),
    }
    return pa.record_batch(
        {
            name: shard[name].take(group_starts[run_starts])
            for name in ("lang", "source")
        }
        | counts
    )
