"""An incrementally updated cell tree: new vectors are inserted into the nearest leaf, and oversized cells are split.

The tree grows like a B-tree. An oversized cell is replaced by several under the same parent, and a level is added when
the root has too many children, so all leaves stay at the same depth. Only members of oversized cells are reassigned,
and empty cells are dropped. The initial load works the same way: it fills one leaf, which is split until no cell is
oversized.

Duplicate vectors cannot be separated, so only distinct vectors count towards a cell's capacity.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, pmod, xxhash64

from storelens.operators.cell_tree import (
    PART_ROWS,
    ROOT_CELL_ID,
    WIDEST,
    assign_child_cells,
    fit_child_centroids,
    find_nearest_leaves,
)
from storelens.operators.frames import (
    materialize,
    materialize_iteration,
    create_local_df,
    union_all,
)
from storelens.operators.joins import balanced_join

# Average number of vectors per leaf after a split. Smaller leaves let a search prune more.
LEAF_VECTORS = 32
# A cell's capacity, as a multiple of the size of a newly split cell.
GROWTH_FACTOR = 3

# Leaves have height 0. ``size`` is the member count; a cell is checked for splitting when it exceeds ``limit``.
CELLS_SCHEMA = "height int, cell bigint, parent bigint, centre array<float>, size bigint, limit bigint"

_FIRST_LEAF_ID = 1


@dataclass(frozen=True)
class IncrementalCellTree:
    """A tree stored as a ``CELLS_SCHEMA`` table, with depth ``levels`` (0 if empty). The caller stores the vectors."""

    cells: DataFrame
    levels: int
    leaf_vectors: int = LEAF_VECTORS
    widest: int = WIDEST

    def tree(self) -> DataFrame:
        """Return the cells in the schema that ``find_nearest_leaves`` expects."""
        return self.cells.selectExpr(
            f"{self.levels - 1} - height AS level", "cell", "parent", "centre"
        )

    def visits(self, queries: DataFrame, width: int) -> DataFrame:
        """Return each query with its nearest leaves as ``block``. Queries need a leading id column and ``features``."""
        return find_nearest_leaves(queries, self.tree(), self.levels, width).drop(
            "width_needed"
        )

    def absorb(
        self,
        inserts: DataFrame,
        deletes: DataFrame,
        load_members: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, IncrementalCellTree]:
        """Insert ``(id, features)`` rows, and remove one vector from the ``cell`` of each row in ``deletes``.

        ``load_members`` must return the remaining ``(id, features, cell)`` rows of the given cells, and is called only
        for cells over their limit. Returns ``(id, cell)`` for the inserted and loaded rows, and the updated tree.
        """
        spark = inserts.sparkSession
        id_col = inserts.columns[0]
        if self.levels:
            assigned = materialize(
                self.visits(inserts, 1).withColumnRenamed("block", "cell")
            )
            leaves = self._level(0)
        else:
            assigned = inserts.selectExpr("*", f"{_FIRST_LEAF_ID}L AS cell")
            leaves = _create_empty_cell(spark, _FIRST_LEAF_ID)
        deltas = assigned.selectExpr("cell", "1 AS change").union(
            deletes.selectExpr("cell", "-1")
        )
        leaves = leaves.join(
            deltas.groupBy("cell").agg(F.sum("change").alias("change")), "cell", "left"
        )
        leaves = materialize(
            leaves.withColumn("size", expr("size + coalesce(change, 0)")).drop("change")
        )
        over_limit = leaves.filter("size > limit")
        within_limit = leaves.filter("size BETWEEN 1 AND limit")
        if over_limit.isEmpty():
            return assigned.select(id_col, "cell"), self._over(within_limit)
        flagged = balanced_join(
            assigned, over_limit.selectExpr("cell", "true AS due"), ["cell"], "left"
        )
        members = (
            flagged.filter("due")
            .select(assigned.columns)
            .unionByName(load_members(over_limit.select("cell")))
        )
        reassigned, new_leaves = _split_oversized_cells(
            members, over_limit, GROWTH_FACTOR * self.leaf_vectors
        )
        return flagged.filter("due IS NULL").select(id_col, "cell").union(
            reassigned
        ), self._over(within_limit.unionByName(new_leaves))

    def _level(self, height: int) -> DataFrame:
        return self.cells.filter(f"height = {height}").drop("height")

    def _over(self, leaves: DataFrame) -> IncrementalCellTree:
        """Rebuild the tree bottom-up from the given leaves, recounting, splitting or dropping parents as needed."""
        levels = [leaves]
        while (count := levels[-1].count()) and (
            len(levels) < self.levels or count > self.widest
        ):
            height, children = len(levels), levels.pop()
            if height < self.levels:
                parents = self._level(height)
            else:
                parents = _create_empty_cell(leaves.sparkSession, -height)
                children = children.withColumn("parent", lit(-height))
            members = children.selectExpr(
                "cell AS child", "centre AS features", "bigint(parent) AS cell"
            )
            reassigned, parents = _split_oversized_cells(members, parents, self.widest)
            levels += [
                children.drop("parent").join(reassigned.toDF("cell", "parent"), "cell"),
                parents,
            ]
        cells = union_all(
            level.withColumn("height", lit(height))
            for height, level in enumerate(levels)
        )
        return replace(
            self,
            cells=cells.select(self.cells.columns),
            levels=len(levels) if count else 0,
        )


def _create_empty_cell(spark: SparkSession, cell: int) -> DataFrame:
    """Create an empty child of the root with limit 0, so that the first insert triggers a split check."""
    return create_local_df(
        spark, [(0, cell, ROOT_CELL_ID, None, 0, 0)], CELLS_SCHEMA
    ).drop("height")


def _split_oversized_cells(
    members: DataFrame, cells: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Repeatedly split cells that have more than ``capacity`` distinct vectors or no centroid.

    ``members`` must hold all ``(id, features, cell)`` rows of ``cells``. Returns every ``(id, cell)`` assignment
    and the non-empty cells.
    """
    id_col = members.columns[0]
    final_assignments = []
    final_cells = []
    prev_stats = None
    while True:
        members = materialize_iteration(members)
        distinct_count = count_distinct(xxhash64("features")).alias("kinds")
        counts = members.groupBy("cell").agg(F.count("*").alias("size"), distinct_count)
        cell_stats = materialize_iteration(
            cells.select("cell", "parent", "centre").join(counts, "cell")
        )
        needs_split = expr(f"kinds > {capacity} OR centre IS NULL")
        split_stats = (
            cell_stats.filter(needs_split)
            .agg(F.count("*"), F.sum("kinds"), F.max("size").alias("largest"))
            .first()
        )
        if split_stats.largest is None or split_stats == prev_stats:
            cells = union_all([*final_cells, cell_stats]).withColumn(
                "limit", expr(f"{capacity} + 2 * (size - kinds)")
            )
            return union_all(
                [*final_assignments, members.select(id_col, "cell")]
            ), cells.drop("kinds")

        oversized = cell_stats.filter(needs_split)
        prev_stats = split_stats
        num_children_expr = f"int(least(ceil(kinds * {GROWTH_FACTOR} / {capacity}), {WIDEST})) AS children"
        split_plans = oversized.selectExpr(
            "cell", num_children_expr, f"ceil(size / {PART_ROWS}) AS parts"
        )
        with_plan = balanced_join(members, split_plans, ["cell"], "left")
        partitioned = with_plan.filter("parts IS NOT NULL").withColumn(
            "part", pmod(xxhash64(id_col), col("parts"))
        )
        centroids = fit_child_centroids(
            partitioned, math.ceil(split_stats.largest / PART_ROWS), PART_ROWS // WIDEST
        )
        # A split cell is permanently removed, so ids derived from it are never reused.
        centroids = materialize_iteration(
            centroids.withColumn("cell", xxhash64("parent", "cell"))
        )
        final_assignments.append(
            with_plan.filter("parts IS NULL").select(id_col, "cell")
        )
        final_cells.append(cell_stats.filter(~needs_split))
        members = assign_child_cells(partitioned, centroids).select(members.columns)
        cells = centroids.selectExpr(
            "cell", "parent AS former", "CAST(centre AS array<float>) AS centre"
        )
        cells = cells.join(oversized.selectExpr("cell AS former", "parent"), "former")
