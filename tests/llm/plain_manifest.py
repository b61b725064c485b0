"""Pure-Python reference implementation of the Merkle manifest."""

from collections import defaultdict
from hashlib import sha256
from itertools import batched


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes, fanout):
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = list(batched(nodes, fanout))
    root, parent_proofs = tree([digest(*group) for group in groups], fanout)
    steps = [
        (group[:i], group[i + 1 :], proof)
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]
    return root, [
        [("".join(left), "".join(right)), *proof] for left, right, proof in steps
    ]


def entries(rows, fanout=8):
    """Yield ``(row, subroot, root, proof)`` for each row."""
    rows_by_language = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf(row))
    ):
        rows_by_language[row["lang"]].append(row)
    languages = sorted(
        rows_by_language, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        tree([leaf(row) for row in rows_by_language[lang]], fanout)
        for lang in languages
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    for lang, (subroot, leaf_proofs), subroot_proof in zip(
        languages, subtrees, subroot_proofs
    ):
        yield from (
            (row, subroot, root, proof + subroot_proof)
            for row, proof in zip(rows_by_language[lang], leaf_proofs)
        )


def compute_expected_audit(rows, copied_rows):
    """Yield the expected audit results for ``copied_rows``, which must have one row per original, in the same order."""
    copy_by_row_id = {
        id(row): copied_row for row, copied_row in zip(rows, copied_rows, strict=True)
    }
    for row, subroot, root, proof in entries(rows):
        computed_hash = leaf(copy_by_row_id[id(row)])
        for left, right in proof:
            computed_hash = digest(left, computed_hash, right)
        yield row["doc_id"], leaf(row), subroot, root, digest(
            *map("".join, proof)
        ), computed_hash, computed_hash == root
