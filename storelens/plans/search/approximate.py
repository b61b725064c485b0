"""Approximate nearest neighbour search with an inverted file (IVF) index.

Chunks are assigned to cells, and each query probes the nearest cells.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from storelens.functions.vectors import normalize_rows
from storelens.operators.cell_tree import (
    PART_ROWS,
    WIDEST,
    build_tree,
    find_nearest_leaves,
    compute_tree_shape,
    tune_beam_width,
)
from storelens.operators.clustering import VoronoiCells, fit_kmeans, sample_points
from storelens.operators.frames import run_concurrently, materialize, create_local_df
from storelens.operators.matching import top_k_matches, vector_cosine
from storelens.plans.search.exact import (
    EMBEDDING_DIM,
    DEFAULT_TOP_K,
    DISPLAY_COLUMNS,
    vector_search_exact,
    with_vector_features,
)
from storelens.plans.search.feed import get_live_chunks
from storelens.plans.search.indexing import READY_PROPERTY, is_ready
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

CELL_INDEX = "cell_index"
INDEX_CENTRES = "cell_index_centres"
CHUNK_CELLS = "chunk_cells"
CELL_CENTRES = "cell_centres"

PROBES = "storelens.probes"
LEVELS = "storelens.levels"
ITERATIONS = "storelens.iterations"

# Fraction of the true nearest neighbours that the probed cells must contain when tuning the index.
TARGET_RECALL = 0.98

_SAMPLE_PER_CELL = 8
_SMALLEST_SAMPLE = 1024
_TRIAL_QUESTIONS = 256
_NO_CELLS = VoronoiCells(np.empty((0, EMBEDDING_DIM)), np.empty((0, EMBEDDING_DIM)), 0)


def build_ivf_index(
    workspace: Workspace,
    chunks_df: DataFrame,
    rebuild: bool = False,
    widest: int = WIDEST,
    part_rows: int = PART_ROWS,
) -> None:
    """Build an IVF index over chunks with a valid ``embedding``. A ready index is reused unless ``rebuild`` is set.

    Cells are fitted on all vectors, and the cell count grows with the vector count. Rows are sorted by cell and
    chunk ID, so searches skip the files of unprobed cells and a cell with many duplicates spans multiple files.
    """
    if is_ready(workspace, CELL_INDEX) and not rebuild:
        return
    vectors_df = materialize(with_vector_features(chunks_df, "embedding"))
    num_vectors = vectors_df.count()
    num_levels, branching_factor = compute_tree_shape(num_vectors, widest)
    assignments_df, tree_df = build_tree(vectors_df, num_vectors, widest, part_rows)
    assignments_df = materialize(assignments_df)
    *_, num_probes = run_concurrently(
        workspace.spark,
        [
            partial(
                workspace.replace,
                CELL_INDEX,
                assignments_df.orderBy("cell", "chunk_id"),
                "The cell of each chunk.",
            ),
            partial(
                workspace.replace,
                INDEX_CENTRES,
                tree_df,
                "The tree of cells, with the mean unit vector of each.",
            ),
            lambda: (
                _estimate_num_probes(
                    assignments_df, tree_df, num_levels, branching_factor
                )
                if num_vectors
                else 1
            ),
        ],
    )
    workspace.set_properties(
        CELL_INDEX,
        {PROBES: str(num_probes), LEVELS: str(num_levels), READY_PROPERTY: "true"},
    )


def search_ivf_index(
    workspace: Workspace,
    queries_df: DataFrame,
    k: int = DEFAULT_TOP_K,
    num_probes: int | None = None,
) -> DataFrame:
    """Return the top ``k`` chunks from the ``num_probes`` cells nearest to each ``query_vector``.

    Candidates are scored by exact cosine similarity.
    """
    properties = workspace.properties(CELL_INDEX)
    if properties.get(READY_PROPERTY) != "true":
        raise LookupError(f"{workspace.table(CELL_INDEX)} has not been built")
    query_vectors_df = with_vector_features(
        queries_df.select("question_id", "query_vector"), "query_vector"
    )
    # Probe more than k cells because some may be empty.
    beam_width = max(2 * k, num_probes or int(properties[PROBES]))
    num_levels = int(properties[LEVELS])
    probes_df = materialize(
        find_nearest_leaves(
            query_vectors_df, workspace.read(INDEX_CENTRES), num_levels, beam_width
        )
    )
    return top_k_matches(
        probes_df,
        workspace.read(CELL_INDEX).withColumnRenamed("cell", "block"),
        vector_cosine,
        k,
    )


def vector_search_approx(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    k: int = DEFAULT_TOP_K,
    rebuild: bool = False,
) -> DataFrame:
    """Index the current chunks if needed and return the approximate top ``k`` per evaluation question."""
    workspace = workspace or Workspace.scratch(spark)
    build_ivf_index(
        workspace,
        get_live_chunks(
            read_table(spark, source, "chunk_changes"), "embedding", *DISPLAY_COLUMNS
        ),
        rebuild,
    )
    return search_ivf_index(workspace, read_table(spark, source, "eval_questions"), k)


def approximate_search_recall(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Compute recall per evaluation question.

    Recall is the fraction of approximate hits that score at least as high as the lowest-scoring exact hit.
    """
    thresholds_df = (
        vector_search_exact(spark, source)
        .groupBy("question_id")
        .agg(F.min("score").alias("exact_last_score"))
    )
    return (
        vector_search_approx(spark, source, workspace)
        .join(thresholds_df, "question_id")
        .groupBy("question_id", "exact_last_score")
        .agg(
            F.min("score").alias("last_score"),
            expr("avg(int(score >= exact_last_score - 1e-9)) AS recall"),
        )
    )


def cluster_index_vectors(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    count: int = 16,
) -> DataFrame:
    """Cluster the current chunk vectors into ``count`` cells with k-means and write the assignments and centroids."""
    chunks_df = get_live_chunks(read_table(spark, source, "chunk_changes"), "embedding")
    vectors_df = materialize(with_vector_features(chunks_df, "embedding"))
    cells = _NO_CELLS
    if not vectors_df.isEmpty():
        sample = sample_points(
            vectors_df, "features", max(_SMALLEST_SAMPLE, _SAMPLE_PER_CELL * count)
        )
        cells = fit_kmeans(vectors_df, "features", sample, count, settled=0.97)
    assignments_df = vectors_df.select(
        "chunk_id", cells.place("features").alias("place")
    ).select("chunk_id", "place.*")
    return _write_cells(workspace or Workspace.scratch(spark), assignments_df, cells)


def _write_cells(
    workspace: Workspace, assignments_df: DataFrame, cells: VoronoiCells
) -> DataFrame:
    centroids_df = create_local_df(
        workspace.spark,
        enumerate(cells.centres.tolist()),
        "cell int, centre array<double>",
    )
    stored_df, _ = run_concurrently(
        workspace.spark,
        [
            partial(
                workspace.replace,
                CHUNK_CELLS,
                assignments_df,
                "The cell of each chunk.",
            ),
            partial(
                workspace.replace,
                CELL_CENTRES,
                centroids_df.coalesce(1),
                "The mean unit vector of each cell.",
            ),
        ],
    )
    workspace.set_properties(CELL_CENTRES, {ITERATIONS: str(cells.iterations)})
    return stored_df


def _estimate_num_probes(
    assignments_df: DataFrame,
    tree_df: DataFrame,
    num_levels: int,
    branching_factor: int,
) -> int:
    """Estimate how many cells a query must probe to reach ``TARGET_RECALL``.

    Well-clustered data needs few probes, while unclustered data needs most cells. Synthetic queries are built by
    adding noise of equal magnitude to indexed vectors; exact search over the full index gives the ground truth.
    """
    rng = np.random.default_rng(0)
    sample = sample_points(assignments_df, "features", _TRIAL_QUESTIONS)
    query_vectors = sample[rng.integers(len(sample), size=_TRIAL_QUESTIONS)]
    query_vectors = query_vectors + normalize_rows(rng.normal(size=query_vectors.shape))
    queries_df = create_local_df(
        assignments_df.sparkSession,
        enumerate(query_vectors.tolist()),
        "trial int, features array<double>",
    )
    beam_width = tune_beam_width(
        queries_df,
        assignments_df,
        tree_df,
        num_levels,
        DEFAULT_TOP_K,
        TARGET_RECALL,
        first_guess=branching_factor,
    )
    return max(beam_width, math.ceil(2 * math.sqrt(branching_factor)))
