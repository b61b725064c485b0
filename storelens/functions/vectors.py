"""Column expressions and executor-side Arrow batch helpers for vectors and bag-of-words features."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from storelens.functions.text import tokens

EMBEDDING_DIM = 256

# Maximum rows per dense matrix within a task, regardless of the input batch size.
EMBEDDING_BATCH_SIZE = 1024


def is_valid_vector(vector_col: str, dim: int) -> Column:
    """Check that a vector has ``dim`` elements, contains no nulls and is not all zeros."""
    return expr(
        f"size({vector_col}) = {dim} AND (array_min({vector_col}) < 0 OR array_max({vector_col}) > 0)"
        f" AND forall({vector_col}, value -> value IS NOT NULL)"
    )


def vector_sum(vector_col: str, dim: int) -> Column:
    """Aggregate vectors of dimension ``dim`` into their element-wise sum."""
    return expr(
        f"array({', '.join(f'sum({vector_col}[{index}])' for index in range(dim))})"
    )


def hashed_embedding(text: Column | str) -> Column:
    """Embed text as L2-normalized token counts, bucketed by the first MD5 byte. Return null if there are no tokens.

    Feature hashing needs no trained model, so each chunk can be embedded independently as soon as it changes.
    """
    return hashed_embedding_with_norm(text)["vector"]


def hashed_embedding_with_norm(text: Column | str) -> Column:
    """Return a struct of the ``hashed_embedding`` as ``vector`` and the L2 ``norm`` needed to recover raw counts."""
    return arrow_udf(_embed_token_lists, "vector array<float>, norm double")(
        tokens(text)
    )


def _embed_token_lists(token_lists: pa.Array) -> pa.Array:
    starts = range(0, max(len(token_lists), 1), EMBEDDING_BATCH_SIZE)
    return pa.concat_arrays(
        [
            _embed_batch(token_lists.slice(start, EMBEDDING_BATCH_SIZE))
            for start in starts
        ]
    )


def _embed_batch(token_lists: pa.Array) -> pa.Array:
    term_matrix = SparseTermMatrix.of(token_lists)
    digests = (
        hashlib.md5(term.encode(), usedforsecurity=False).digest()
        for term in term_matrix.terms.to_pylist()
    )
    buckets = np.fromiter((digest[0] for digest in digests), np.int64)
    flat_indices = term_matrix.row * EMBEDDING_DIM + buckets[term_matrix.term]
    counts = np.bincount(
        flat_indices, term_matrix.weight, len(token_lists) * EMBEDDING_DIM
    ).reshape(-1, EMBEDDING_DIM)
    vectors = to_list_array(
        normalize_rows(counts).astype(np.float32), missing=~counts.any(axis=1)
    )
    return pa.StructArray.from_arrays(
        [vectors, pa.array(np.linalg.norm(counts, axis=1))], ["vector", "norm"]
    )


class SparseTermMatrix(NamedTuple):
    """A COO matrix with ``height`` rows, sorted by term: ``terms[term[i]]`` has ``weight[i]`` in ``row[i]``."""

    height: int
    terms: pa.Array
    term: np.ndarray
    row: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.Array) -> SparseTermMatrix:
        """Build a matrix from lists of tokens (weight 1 per occurrence) or lists of ``struct<token, weight>``."""
        values, weights = token_lists.flatten(), None
        if pa.types.is_struct(values.type):
            values, weights = values.field("token"), values.field("weight").to_numpy()
        encoded = values.dictionary_encode()
        rows = np.repeat(
            np.arange(len(token_lists)),
            token_lists.value_lengths().fill_null(0).to_numpy(),
        )
        stride = max(len(token_lists), 1)
        flat_indices, inverse = np.unique(
            encoded.indices.to_numpy().astype(np.int64) * stride + rows,
            return_inverse=True,
        )
        return cls(
            len(token_lists),
            encoded.dictionary,
            *np.divmod(flat_indices, stride),
            np.bincount(inverse, weights) * 1.0,
        )

    def unit(self) -> SparseTermMatrix:
        """L2-normalize each row."""
        return self._replace(
            weight=self.weight
            / np.sqrt(np.bincount(self.row, self.weight**2))[self.row]
        )

    def within(self, vocabulary: pa.Array) -> SparseTermMatrix:
        """Drop out-of-vocabulary terms, then reindex and sort the rest in vocabulary order."""
        term_ids = (
            pc.index_in(self.terms, vocabulary).fill_null(-1).to_numpy()[self.term]
        )
        indices = np.argsort(term_ids, kind="stable")[np.count_nonzero(term_ids < 0) :]
        return SparseTermMatrix(
            self.height,
            vocabulary,
            term_ids[indices],
            self.row[indices],
            self.weight[indices],
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((self.height, len(self.terms)))
        matrix[self.row, self.term] = self.weight
        return matrix


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, using ``missing`` as the null mask."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sum_rows_by_group(
    groups: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique groups, the row count per group and the element-wise sum of each group's rows."""
    order = np.argsort(groups, kind="stable")
    unique_groups, starts, counts = np.unique(
        groups[order], return_index=True, return_counts=True
    )
    return unique_groups, counts, np.add.reduceat(matrix[order], starts)
