"""A hierarchical k-means tree over unit vectors, whose depth scales with the data.

Each level splits every cell by running k-means on all its vectors. A large cell is clustered per partition, and the
resulting centroids are merged by weighted k-means (Guha et al., "Clustering Data Streams", 2003), so a level takes
two passes regardless of its size.

Every row passes through the root, so its few child centroids are shipped in a UDF closure. All deeper centroids stay
in a DataFrame.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, posexplode, xxhash64

from storelens.functions.vectors import to_list_array, to_matrix, normalize_rows
from storelens.operators.clustering import fit_local_kmeans, find_nearest_centroids
from storelens.operators.frames import materialize, materialize_iteration, union_all
from storelens.operators.matching import TIE_DECIMALS, top_k_matches, vector_cosine

# Number of vectors one task clusters at a time, and the maximum number of children per cell.
PART_ROWS, WIDEST = 8192, 256
# Target mean leaf size as the data grows.
LEAF_ROWS = 256
ROOT_CELL_ID = 0

_CENTROIDS_SCHEMA = "cell bigint, parent bigint, part bigint, children int, weight double, centre array<double>"


def compute_tree_shape(num_vectors: int, max_fanout: int = WIDEST) -> tuple[int, int]:
    """Return the number of levels and the number of children per cell."""
    num_leaves = max(2 * math.sqrt(num_vectors), num_vectors / LEAF_ROWS, 2)
    levels = math.ceil(math.log(num_leaves, max_fanout))
    return levels, math.ceil(num_leaves ** (1 / levels))


def build_tree(
    vectors: DataFrame,
    num_vectors: int,
    max_fanout: int = WIDEST,
    partition_rows: int = PART_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return the input rows with their leaf as ``cell``, and the tree as ``(level, cell, parent, centre)``.

    ``vectors`` must hold ``num_vectors`` materialized rows, with an id as the first column and a ``features`` column.
    """
    levels, fanout = compute_tree_shape(num_vectors, max_fanout)
    max_partitions = math.ceil(num_vectors / partition_rows)
    merge_fan_in = max(2, partition_rows // fanout)
    members = vectors.selectExpr(
        "*", f"{ROOT_CELL_ID}L AS cell", f"{max_partitions}L AS parts"
    )
    level_dfs = []

    def split_root(cells: pa.Table) -> DataFrame:
        assign_udf = arrow_udf(
            lambda features: _place(features, cells, partition_rows),
            "cell bigint, parts bigint",
        )
        return vectors.withColumn("placed", assign_udf("features")).select(
            *vectors.columns, "placed.*"
        )

    for level in range(levels):
        members = materialize_iteration(members) if level else members
        partitioned = members.withColumn(
            "part", pmod(xxhash64(vectors.columns[0], lit(level)), col("parts"))
        )
        centroids = fit_child_centroids(
            partitioned.withColumn("children", lit(fanout)),
            max_partitions,
            merge_fan_in,
        )
        if level:
            centroids = materialize_iteration(centroids)
            members = assign_child_cells(partitioned, centroids, partition_rows)
        else:
            top_cells = centroids.toArrow()
            centroids = vectors.sparkSession.createDataFrame(
                top_cells, centroids.schema
            ).coalesce(1)
            members = split_root(top_cells)
        level_dfs.append(
            centroids.select(lit(level).alias("level"), "cell", "parent", "centre")
        )
    return members.drop("parts"), union_all(level_dfs)


def fit_child_centroids(
    partitioned: DataFrame, max_partitions: int, merge_fan_in: int
) -> DataFrame:
    """Fit up to ``children`` centroids per ``cell`` by clustering ``features`` per ``part`` and merging the results."""

    def cluster(rows: pa.Table) -> pa.Table:
        points = (
            to_matrix(rows["centre"])
            if "weight" in rows.column_names
            else normalize_rows(to_matrix(rows["features"]))
        )
        weights = (
            rows["weight"].to_numpy()
            if "weight" in rows.column_names
            else np.ones(len(rows))
        )
        centroids, weights = fit_local_kmeans(
            points, weights, rows["children"][0].as_py()
        )
        parents, partition_ids, fanout = (
            rows[name].to_numpy()[: len(centroids)]
            for name in ("parent", "part", "children")
        )
        columns = [
            parents * fanout + np.arange(len(centroids)),
            parents,
            partition_ids,
            fanout,
            weights,
            to_list_array(centroids),
        ]
        return pa.table(
            columns, ["cell", "parent", "part", "children", "weight", "centre"]
        )

    points = partitioned.selectExpr("cell AS parent", "part", "children", "features")
    centroids, num_partitions = (
        points.groupBy("parent", "part").applyInArrow(cluster, _CENTROIDS_SCHEMA),
        max_partitions,
    )
    while num_partitions > 1:
        grouped = centroids.withColumn(
            "part", expr(f"part div {merge_fan_in}")
        ).groupBy("parent", "part")
        centroids, num_partitions = grouped.applyInArrow(
            cluster, _CENTROIDS_SCHEMA
        ), math.ceil(num_partitions / merge_fan_in)
    return centroids


def assign_child_cells(
    partitioned: DataFrame, centroids: DataFrame, partition_rows: int = PART_ROWS
) -> DataFrame:
    """Set each row's ``cell`` to the nearest child of its current cell, and ``parts`` to that child's partition count."""

    def assign_partition(rows: pa.Table, cells: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.drop_columns("part")
        cell, parts = _place(rows["features"], cells, partition_rows).flatten()
        return (
            rows.drop_columns(["cell", "parts", "part"])
            .append_column("cell", cell)
            .append_column("parts", parts)
        )

    # Replicate each cell's child centroids to all of its partitions.
    replicas = centroids.join(
        partitioned.selectExpr("cell AS parent", "parts").distinct(), "parent"
    )
    replicas = replicas.selectExpr(
        "parent", "explode(sequence(0L, parts - 1)) AS part", "cell", "weight", "centre"
    )
    cogrouped = partitioned.groupBy("cell", "part").cogroup(
        replicas.groupBy("parent", "part")
    )
    return cogrouped.applyInArrow(
        assign_partition, partitioned.drop("part").schema.toNullable()
    )


def find_nearest_leaves(
    queries: DataFrame, tree: DataFrame, levels: int, width: int
) -> DataFrame:
    """Find up to ``width`` leaves per query by beam search, returning one row per leaf with its id as ``block``.

    ``queries`` must have an id as the first column and a ``features`` column. At each level, a query keeps the
    ``width`` nearest children of its current cells. ``width_needed`` is the worst rank on the path to a leaf: the
    smallest beam width guaranteed to reach it.
    """
    id_col = queries.columns[0]
    beam = _find_nearest_top_cells(queries, tree, width)
    for level in range(1, levels):
        beam = materialize_iteration(beam)
        cells = tree.filter(f"level = {level}").selectExpr(
            "cell", "parent", "centre AS features", "parent AS block"
        )
        matches = top_k_matches(beam, cells, vector_cosine, width)
        # Avoid a broadcast join: each beam row carries its query's features, which Spark's size estimate misses.
        joined = matches.join(
            beam.withColumnRenamed("block", "parent").hint("merge"), [id_col, "parent"]
        )
        worst_rank_expr = "greatest(width_needed, hit_rank) AS width_needed"
        beam = joined.selectExpr(*queries.columns, "cell AS block", worst_rank_expr)
    return beam


def tune_beam_width(
    queries: DataFrame,
    members: DataFrame,
    tree: DataFrame,
    levels: int,
    k: int,
    target_recall: float,
    first_guess: int,
) -> int:
    """Return the smallest beam width that reaches ``target_recall`` at ``k`` on the ``(trial, features)`` queries.

    ``members`` must have an id as the first column, plus ``features`` and ``cell``. The exact neighbours are found by
    comparing every member with every query.
    """
    neighbours = top_k_matches(
        queries,
        members.select(members.columns[0], "cell", "features"),
        vector_cosine,
        k,
    )
    neighbours = materialize(neighbours.selectExpr("trial", "cell AS block"))
    width = first_guess
    while True:
        joined = neighbours.join(
            find_nearest_leaves(queries, tree, levels, width),
            ["trial", "block"],
            "left",
        )
        widths = (
            joined.select("width_needed").toArrow()[0].fill_null(width + 1).to_numpy()
        )
        if (required_width := np.quantile(widths, target_recall)) <= width:
            return math.ceil(required_width)
        width *= 4


def _place(features: pa.Array, cells: pa.Table, partition_rows: int) -> pa.StructArray:
    cells = cells.sort_by("cell")
    nearest = find_nearest_centroids(
        normalize_rows(to_matrix(features)), to_matrix(cells["centre"])
    )
    num_partitions = np.ceil(cells["weight"].to_numpy() / partition_rows).astype(
        np.int64
    )
    return pa.StructArray.from_arrays(
        [cells["cell"].to_numpy()[nearest], num_partitions[nearest]], ["cell", "parts"]
    )


def _find_nearest_top_cells(
    queries: DataFrame, tree: DataFrame, width: int
) -> DataFrame:
    """Find each query's ``width`` nearest top-level cells without a shuffle. Ties go to the lowest cell id."""
    cells = tree.filter("level = 0").select("cell", "centre").toArrow().sort_by("cell")
    if not len(cells):
        return queries.selectExpr(
            "*", f"{ROOT_CELL_ID}L AS block", "0 AS width_needed"
        ).limit(0)
    cell_ids = cells["cell"].to_numpy()
    centroids = cells["centre"].combine_chunks()
    k = min(width, len(cells))

    def rank_cells(features: pa.Array) -> pa.Array:
        scores = np.rint(vector_cosine(features, centroids) * 10**TIE_DECIMALS)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * k, cell_ids[top_indices].ravel()
        )

    ranked = queries.select(
        "*",
        posexplode(arrow_udf(rank_cells, "array<bigint>")("features")).alias(
            "_at", "block"
        ),
    )
    return ranked.selectExpr(*queries.columns, "block", "_at + 1 AS width_needed")
