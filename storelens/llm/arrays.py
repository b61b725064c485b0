"""NumPy and Arrow helpers that run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts. Text i is ``ids[offsets[i]:offsets[i + 1]]``, where ids index into ``distinct``."""

    ids: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text that each item belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count occurrences of each distinct item in the texts selected by ``text_mask``."""
        return np.bincount(
            self.ids[np.repeat(text_mask, np.diff(self.offsets))],
            minlength=len(self.distinct),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the item values for each text. Every text must have at least one item."""
        return np.add.reduceat(values.astype(np.float64)[self.ids], self.offsets[:-1])


def encode(items: pa.Array, offsets: np.ndarray) -> EncodedTexts:
    encoded = pc.dictionary_encode(items)
    return EncodedTexts(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer, with their start offsets plus the final end offset."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(rows: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialize each row, or each range of rows between consecutive ``offsets``, as one binary value."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1) if offsets is None else offsets
    byte_offsets = offsets.astype(np.int64) * (
        rows.itemsize * int(np.prod(rows.shape[1:]))
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(rows.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, plus the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the integer sum per key and each row's index into the unique keys."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(unique_keys), np.int64)
    np.add.at(sums, inverse, values.astype(np.int64))
    return unique_keys, sums, inverse


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        boundaries = run_offsets(to_byte_buffer(batch["text"])[1][:-1] // target_bytes)
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)
