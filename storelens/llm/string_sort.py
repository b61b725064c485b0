"""Deep-shallow string sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction", 2004).

Multikey quicksort is fast when strings differ early, but slow on long common prefixes, which it scans repeatedly.
It therefore stops at a shallow depth, and each group that is still tied is sorted with a blind trie, which scans a
string once and then inspects only the bytes where strings branch.
"""

from __future__ import annotations

import numpy as np

from storelens.llm.arrays import concat_ranges

SORT_PREFIX_BYTES = 24
# The quicksort compares eight bytes at a time.
_KEY_BYTES = 8


def sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a byte matrix's rows, and the longest common prefix (LCP) array.

    The LCP array holds the length of the prefix that each sorted row shares with the previous one.
    """
    order, tied_groups = _multikey_quicksort(strings[:, :SORT_PREFIX_BYTES])
    width = strings.shape[1]
    for start, size in tied_groups:
        indices = order[start : start + size]
        data = strings[indices].tobytes()
        indices[:] = indices[
            _blind_trie_sort(
                [data[pos : pos + width] for pos in range(0, len(data), width)]
            )
        ]
    mismatches = np.ones((len(order), width + 1), bool)
    mismatches[1:, :width] = strings[order[1:]] != strings[order[:-1]]
    return order, mismatches.argmax(axis=1)


def _multikey_quicksort(
    prefixes: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the indices that sort the rows, and the ``(start, size)`` of each run of equal rows in that order.

    Each iteration three-way partitions all unsorted ranges at once. Rows equal to the pivot advance to the next key.
    """
    keys = np.pad(prefixes, ((0, 0), (0, -prefixes.shape[1] % _KEY_BYTES)))
    keys = np.ascontiguousarray(keys).view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    tied_groups = []
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(starts)), sizes)
        rows = order[positions]
        row_keys = keys[rows, depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        bucket_ids = 3 * range_ids + (row_keys >= pivots) + (row_keys > pivots)
        order[positions] = rows[np.argsort(bucket_ids, kind="stable")]
        counts = np.bincount(bucket_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_tied = (sizes > 1) & (depths == keys.shape[1])
        tied_groups += zip(starts[is_tied].tolist(), sizes[is_tied].tolist())
    return order, tied_groups


def _blind_trie_sort(strings: list[bytes]) -> list[int]:
    """Return the indices that sort equal-length strings.

    An internal node is ``(depth, children by byte)``; a leaf lists the indices of equal strings.
    """
    trie: dict = {0: [0]}
    for index in range(1, len(strings)):
        string, node = strings[index], trie[0]
        # Following only the branching bytes leads to a string with the longest common prefix.
        while isinstance(node, tuple):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        nearest = strings[node[0]]
        lcp = (
            len(string)
            - ((int.from_bytes(string) ^ int.from_bytes(nearest)).bit_length() + 7) // 8
        )
        if lcp == len(string):
            node.append(index)
            continue
        siblings, byte = trie, 0
        while isinstance(node := siblings[byte], tuple) and node[0] < lcp:
            siblings, byte = node[1], string[node[0]]
        if isinstance(node, tuple) and node[0] == lcp:
            node[1][string[lcp]] = [index]
        else:
            siblings[byte] = lcp, {nearest[lcp]: node, string[lcp]: [index]}

    order, stack = [], [trie[0]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order
