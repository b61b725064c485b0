"""Top-k similarity search that avoids materializing a row per query-item pair.

Each task scores pairs as a matrix and emits only the top items per query. Queries under a size threshold
are broadcast, so the items are not shuffled. Above the threshold, both sides are split into partitions of
bounded size and each pair of partitions is scored in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import broadcast, expr, row_number
from pyspark.sql.types import StructType

from storelens.functions.vectors import (
    EMBEDDING_BATCH_SIZE,
    SparseTermMatrix,
    to_matrix,
    normalize_rows,
)
from storelens.operators.frames import materialize
from storelens.operators.joins import salted_join

SimilarityFn = Callable[[pa.Array, pa.Array], np.ndarray]

# Scores equal to this many decimals are tied. Ties are broken by the lowest item id.
TIE_DECIMALS = 9

# Maximum number of feature values (vector entries or tokens) to broadcast, and the target number per partition.
MAX_PARTITION_VALUES = 2_000_000

_MAX_SCORES_PER_BATCH = 4_000_000
_DENSE_TOKEN_THRESHOLD = 0.01
_ROW_SIZE_EXPR = "size(features) + 8"
# Maximum number of queried blocks to push down as a filter, which lets the item scan skip other blocks' files.
_MAX_LISTED_BLOCKS = 2000
# Maximum number of blocks for which the per-block partition counts are broadcast.
_BROADCAST_BLOCKS = 100_000


def vector_cosine(queries: pa.Array, items: pa.Array) -> np.ndarray:
    return normalize_rows(to_matrix(queries)) @ normalize_rows(to_matrix(items)).T


def token_cosine(queries: pa.Array, items: pa.Array) -> np.ndarray:
    return _sparse_dot_products(
        SparseTermMatrix.of(queries).unit(), SparseTermMatrix.of(items).unit()
    )


def token_product(queries: pa.Array, items: pa.Array) -> np.ndarray:
    return _sparse_dot_products(
        SparseTermMatrix.of(queries), SparseTermMatrix.of(items)
    )


def _sparse_dot_products(
    asked: SparseTermMatrix, items: SparseTermMatrix
) -> np.ndarray:
    """Compute query-item dot products, with a dense product for frequent terms and sparse updates for the rest."""
    items = items.within(asked.terms)
    query_offsets, item_offsets = (
        np.searchsorted(matrix.term, np.arange(len(asked.terms) + 1))
        for matrix in (asked, items)
    )
    pair_counts = np.diff(query_offsets) * np.diff(item_offsets)
    is_frequent = pair_counts > _DENSE_TOKEN_THRESHOLD * asked.height * items.height
    frequent_terms = asked.terms.filter(is_frequent)
    products = (
        asked.within(frequent_terms).dense() @ items.within(frequent_terms).dense().T
    )
    for term in np.flatnonzero((pair_counts > 0) & ~is_frequent):
        q = slice(*query_offsets[term : term + 2])
        i = slice(*item_offsets[term : term + 2])
        products[asked.row[q, None], items.row[i]] += np.outer(
            asked.weight[q], items.weight[i]
        )
    return products


def top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    similarity: SimilarityFn,
    k: int,
    part_values: int = MAX_PARTITION_VALUES,
    overlapping: bool = False,
) -> DataFrame:
    """Return the ``k`` most similar items per query, as query id, ``hit_rank``, the item's columns and ``score``.

    Both DataFrames must have a leading id column and a non-null array column ``features``. If they have a ``block``
    column, a query is compared only with items in the same block, and may appear once for each block to search.
    With ``overlapping`` an item may also appear in several blocks.
    """
    if k < 1:
        raise ValueError("At least one match must be asked for")
    query_id = queries.columns[0]
    item_id = items.columns[0]
    block = expr("bigint(block)" if "block" in items.columns else "0L")
    queries = queries.select(query_id, "features", block.alias("block"))
    items = items.withColumn("block", block)
    item_schema = items.drop("features", "block").schema
    output_schema = (
        StructType([queries.schema[query_id], *item_schema])
        .add("score", "double")
        .toNullable()
    )

    query_size = queries.selectExpr(f"sum({_ROW_SIZE_EXPR})").first()[0]
    if query_size is None:
        items = items.limit(0)
    if query_size is None or query_size <= part_values:
        candidates = _match_broadcast(queries, items, similarity, k, output_schema)
    else:
        candidates = _match_partitioned(
            queries, items, similarity, k, output_schema, part_values
        )
    if overlapping:
        candidates = candidates.dropDuplicates([query_id, item_id])

    rank_window = Window.partitionBy(query_id).orderBy(
        expr(f"-bigint(rint(score * 1e{TIE_DECIMALS}))"), item_id
    )
    ranked = candidates.select(
        query_id,
        row_number().over(rank_window).alias("hit_rank"),
        *item_schema.names,
        "score",
    )
    return ranked.filter(f"hit_rank <= {k:d}")


def _match_broadcast(
    queries: DataFrame,
    items: DataFrame,
    similarity: SimilarityFn,
    k: int,
    output_schema: StructType,
) -> DataFrame:
    query_table = queries.toArrow()
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_table)
    if 0 < len(blocks := query_table["block"].unique()) <= _MAX_LISTED_BLOCKS:
        items = items.filter(f"block IN ({', '.join(map(str, blocks.to_pylist()))})")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_block = dict(_iter_blocks(broadcast_queries.value))
        for batch in batches:
            for block, block_items in _iter_blocks(pa.table(batch)):
                if block in queries_by_block:
                    yield from _best(
                        queries_by_block[block], block_items, similarity, k
                    ).to_batches()

    return items.mapInArrow(match, output_schema)


def _match_partitioned(
    queries: DataFrame,
    items: DataFrame,
    similarity: SimilarityFn,
    k: int,
    output_schema: StructType,
    part_values: int,
) -> DataFrame:
    def count_partitions(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("block").agg(
            expr(f"ceil(sum({_ROW_SIZE_EXPR}) / {part_values}) AS {side}_parts")
        )

    partition_counts = materialize(
        count_partitions(queries, "query").join(
            count_partitions(items, "item"), "block"
        )
    )
    can_broadcast = partition_counts.count() <= _BROADCAST_BLOCKS

    def join_partition_counts(df: DataFrame) -> DataFrame:
        # Spark estimates an array as one element, so without a hint it would collect the features to broadcast them.
        if can_broadcast:
            return df.join(broadcast(partition_counts), "block")
        return salted_join(df, partition_counts.hint("shuffle_hash"), ["block"])

    def group_by_partition(df: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated = join_partition_counts(df).selectExpr(
            *df.columns,
            f"pmod(xxhash64({df.columns[0]}), {side}_parts) AS {side}_part",
            f"explode(sequence(0L, {other_side}_parts - 1)) AS {other_side}_part",
        )
        # Assign new column ids: both sides derive from partition_counts, which would make the cogroup ambiguous.
        return replicated.toDF(*replicated.columns).groupBy(
            "block", "query_part", "item_part"
        )

    def match(query_group: pa.Table, item_group: pa.Table) -> pa.Table:
        return _best(
            query_group,
            item_group.drop_columns(["query_part", "item_part"]),
            similarity,
            k,
        )

    return (
        group_by_partition(queries, "query", "item")
        .cogroup(group_by_partition(items, "item", "query"))
        .applyInArrow(match, output_schema)
    )


def _best(
    queries: pa.Table, items: pa.Table, similarity: SimilarityFn, k: int
) -> pa.Table:
    """Return the top ``k`` items per query. Items are scored in batches in id order, so ties go to the lowest id."""
    items = items.combine_chunks()
    id_order = pc.sort_indices(items.column(0)).to_numpy().astype(np.int64)
    k = min(k, len(items))
    top_indices = np.empty((len(queries), 0), np.int64)
    scores = np.empty((len(queries), 0))
    for start in range(0, len(items), EMBEDDING_BATCH_SIZE):
        rows = id_order[start : start + EMBEDDING_BATCH_SIZE]
        batch_indices, batch_scores = _score_top_k(
            queries["features"],
            items["features"].take(rows).combine_chunks(),
            similarity,
            k,
        )
        top_indices = np.hstack([top_indices, rows[batch_indices]])
        scores = np.hstack([scores, batch_scores])
        if scores.shape[1] > k:
            top_columns, scores = _top_k_per_row(scores, k)
            top_indices = np.take_along_axis(top_indices, top_columns, axis=1)
    query_ids = queries.column(0).take(np.repeat(np.arange(len(queries)), k))
    hits = items.drop_columns(["features", "block"]).take(top_indices.ravel())
    return hits.add_column(0, queries.column_names[0], query_ids).append_column(
        "score", pa.array(scores.ravel())
    )


def _score_top_k(
    queries: pa.ChunkedArray, items: pa.Array, similarity: SimilarityFn, k: int
) -> tuple[np.ndarray, np.ndarray]:
    k = min(k, len(items))
    batch_size = _MAX_SCORES_PER_BATCH // len(items)
    indices = np.empty((len(queries), k), np.int64)
    scores = np.empty((len(queries), k))
    for start in range(0, len(queries), batch_size):
        matrix = similarity(queries.slice(start, batch_size).combine_chunks(), items)
        indices[start : start + batch_size], scores[start : start + batch_size] = (
            _top_k_per_row(matrix, k)
        )
    return indices, scores


def _top_k_per_row(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``k`` highest scores. Ties go to the lowest index."""
    rounded_scores = np.rint(matrix * 10**TIE_DECIMALS)
    rows = np.arange(len(matrix))
    columns = np.empty((len(matrix), k), np.int64)
    for rank in range(k):
        columns[:, rank] = rounded_scores.argmax(axis=1)
        rounded_scores[rows, columns[:, rank]] = -np.inf
    return columns, np.take_along_axis(matrix, columns, axis=1)


def _iter_blocks(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    table = table.sort_by("block") if len(table["block"].unique()) > 1 else table
    for block, start, count in zip(
        *np.unique(table["block"].to_numpy(), return_index=True, return_counts=True)
    ):
        yield block, table.slice(start, count)
