"""Indexes that are updated incrementally from the chunk table's changes instead of being rebuilt."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from storelens.functions.vectors import hashed_embedding_with_norm
from storelens.operators.cell_tree import WIDEST, tune_beam_width
from storelens.operators.clustering import sample_points
from storelens.operators.frames import materialize, create_local_df
from storelens.operators.growing_cells import (
    CELLS_SCHEMA,
    LEAF_VECTORS,
    IncrementalCellTree,
)
from storelens.operators.joins import balanced_join, push_down_key_filter
from storelens.operators.matching import top_k_matches, vector_cosine
from storelens.plans.documents.chunking import CHUNKS, check_index_readiness
from storelens.plans.search.exact import DEFAULT_TOP_K, DISPLAY_COLUMNS
from storelens.plans.search.feed import diff_chunk_snapshots, get_latest_changes
from storelens.sources.keyed_table import ExpirationResult, KeyedTable
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

SYNCED_INDEX = "synced_index"
SEARCHABLE_INDEX = "searchable_index"

# Non-key columns that an index copies from the chunk table.
SYNCED_COLUMNS = ("chunk_to_retrieve", "chunk_to_embed", "source_file")

# The recall a search must reach on the tuning queries. The index is retuned once the changes since the last tuning run
# reach RETUNE_SHARE of its size, so the amortized tuning cost per change is constant.
TARGET_RECALL, RETUNE_SHARE = 0.95, 0.2

_TRIAL_QUESTIONS, _TRIAL_TOKENS = 256, 7
# Cosine scores of integer counts preserve ties; those of float32 unit vectors differ in the eighth decimal place.
_TOKEN_COUNTS_EXPR = "transform(vector, w -> float(rint(w * norm))) AS features"


class IncrementalIndex(ABC):
    """A chunk table that applies changes idempotently and in any order, indexing only new text.

    A deleted chunk is kept as a versioned tombstone so that an older, late-arriving change cannot restore it, even
    after the version that deleted it has expired.
    """

    _CHUNK = """chunk_id string, commit_version bigint, deleted boolean, chunk_to_retrieve string,
        chunk_to_embed string, source_file string"""
    # Derived columns that are reused while a chunk's text is unchanged, and the subset used to sort large batches.
    _DERIVED: str
    _PLACE: tuple[str, ...] = ()

    def __init__(self, workspace: Workspace, name: str) -> None:
        self.workspace, self.name = workspace, name
        schema = f"{self._CHUNK}, {self._DERIVED}"
        self._table = KeyedTable(
            workspace.spark, workspace.path(name), schema, ["chunk_id"], self._PLACE
        )

    def versions(self) -> range:
        return self._table.versions()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the live chunks of a retained version (default: latest)."""
        return self._table.read(version=version).filter("NOT deleted").drop("deleted")

    def merge(self, changes: DataFrame, maybe_replayed: bool = False) -> int:
        """Atomically apply change feed rows as the next version and return its number.

        With ``maybe_replayed``, no version is created if nothing changes. This check costs an extra pass over the data.
        """
        batch_id = self._table.last_batch() + 1
        stored_state = struct(
            "commit_version",
            "deleted",
            "chunk_to_embed",
            *StructType.fromDDL(self._DERIVED).names,
        )
        updates = (
            get_latest_changes(changes, *SYNCED_COLUMNS)
            .join(
                self._table.read(keys=changes).select(
                    "chunk_id", stored_state.alias("stored")
                ),
                "chunk_id",
                "left",
            )
            .filter("stored IS NULL OR commit_version > stored.commit_version")
            .withColumns(
                {
                    column: expr(f"if(deleted, NULL, {column})")
                    for column in SYNCED_COLUMNS
                }
            )
            .withColumn(
                "same_text",
                expr(
                    "stored.deleted IS FALSE AND chunk_to_embed <=> stored.chunk_to_embed"
                ),
            )
        )
        if maybe_replayed and updates.isEmpty():
            return batch_id - 1
        self._commit(updates, batch_id)
        return batch_id

    def follow(self, table: str = CHUNKS) -> int:
        """Sync with a fully overwritten chunk table by merging its diff against the index.

        Raises ``ValueError`` if the table is not ready, so that an empty load cannot wipe out the index.
        """
        readiness = check_index_readiness(self.workspace, table).first()
        both_empty = readiness.chunk_count == 0 and self.read().isEmpty()
        if not (readiness.ready or both_empty):
            raise ValueError(
                f"{self.workspace.table(table)} is not ready to feed an index: {readiness.asDict()}"
            )
        next_version = (
            self._table.read()
            .selectExpr("coalesce(max(commit_version), 0) + 1")
            .first()[0]
        )
        changes = diff_chunk_snapshots(
            self.read(), self.workspace.read(table), SYNCED_COLUMNS
        )
        return self.merge(changes.withColumn("commit_version", lit(next_version)))

    def expire(self, keep: int) -> ExpirationResult:
        """Expire all but the latest ``keep`` versions and log the storage reclaimed."""
        result = self._expire(keep)
        log_args = (
            list(result.kept),
            result.kept_bytes,
            list(result.expired),
            result.removed_bytes,
        )
        log.info(
            "%s keeps versions %s in %d bytes; %s expired, and %d bytes were removed",
            self.name,
            *log_args,
        )
        if result.left_over:
            log.warning(
                "These folders of earlier runs are no longer needed: %s",
                ", ".join(result.left_over),
            )
        return result

    def _expire(self, keep: int) -> ExpirationResult:
        return self._table.expire(keep)

    @abstractmethod
    def _commit(self, updates: DataFrame, batch_id: int) -> None:
        """Index and upsert the changed chunks. Each row has its previous ``stored`` state and a ``same_text`` flag."""


class SyncedIndex(IncrementalIndex):
    """A vector table that stays in sync with the chunk table and embeds only new text."""

    _DERIVED = "vector array<float>, embedded_in_batch bigint, norm double"

    def __init__(self, workspace: Workspace, name: str = SYNCED_INDEX) -> None:
        super().__init__(workspace, name)

    def read(self, version: int | None = None) -> DataFrame:
        return super().read(version).drop("norm")

    def _commit(self, updates: DataFrame, batch_id: int) -> None:
        self._table.upsert(self._embedded(updates, batch_id), batch_id)

    def _embedded(self, updates: DataFrame, batch_id: int) -> DataFrame:
        return updates.withColumn(
            "fresh",
            hashed_embedding_with_norm(expr("if(same_text, NULL, chunk_to_embed)")),
        ).selectExpr(
            "* EXCEPT (stored, fresh)",
            "if(same_text, stored.vector, fresh.vector) AS vector",
            "if(same_text, stored.norm, fresh.norm) AS norm",
            f"if(same_text, stored.embedded_in_batch, {batch_id}) AS embedded_in_batch",
            *(f"stored.{column}" for column in self._PLACE),
        )


class _TuningState(NamedTuple):
    """A version's cell tree ``levels``, required ``probes``, and number of ``changes`` since the last tuning run."""

    levels: int = 0
    probes: int = 1
    changes: int = 0


class SyncedIvfIndex(SyncedIndex):
    """A synced inverted file (IVF) index that clusters vectors into cells, so each query scans only a small subset.

    A merge assigns changed vectors to the existing cells and splits any that become full. Cells are committed with the
    rows, so an interrupted write leaves the previous version searchable. The cell table has one row per few dozen
    chunks and is rewritten with each version.
    """

    _DERIVED, _PLACE = f"{SyncedIndex._DERIVED}, cell bigint", ("cell",)
    _TUNING = "levels int, probes int, changes bigint"

    def __init__(
        self,
        workspace: Workspace,
        name: str = SEARCHABLE_INDEX,
        leaf_vectors: int = LEAF_VECTORS,
        widest: int = WIDEST,
    ) -> None:
        super().__init__(workspace, name)
        self._shape = leaf_vectors, widest

    def cells(self) -> DataFrame:
        return self._state(self._table.last_batch())[0].cells

    def search(
        self, questions: DataFrame, k: int = DEFAULT_TOP_K, probes: int | None = None
    ) -> DataFrame:
        """Return the top ``k`` chunks by exact cosine similarity from the cells nearest to each ``query_text``.

        ``probes`` is the number of cells to search and defaults to the tuned value. Cells are never empty, so a
        question gets fewer than ``k`` hits only if the index has fewer than ``k`` chunks.
        """
        version = self._table.last_batch()
        tree, tuning = self._state(version)
        embedded = questions.select(
            "question_id", hashed_embedding_with_norm("query_text").alias("embedded")
        )
        query_vectors = (
            materialize(embedded.select("question_id", "embedded.*"))
            .dropna()
            .selectExpr("question_id", _TOKEN_COUNTS_EXPR)
        )
        probed_cells = materialize(
            tree.visits(query_vectors, max(k, probes or tuning.probes))
        )
        chunks = self._table.read(version=version if version >= 0 else None).filter(
            "cell IS NOT NULL"
        )
        return top_k_matches(
            probed_cells,
            chunks.selectExpr(
                "chunk_id", *DISPLAY_COLUMNS, _TOKEN_COUNTS_EXPR, "cell AS block"
            ),
            vector_cosine,
            k,
        )

    def _state(self, version: int) -> tuple[IncrementalCellTree, _TuningState]:
        if version < 0:
            return (
                IncrementalCellTree(
                    create_local_df(self.workspace.spark, [], CELLS_SCHEMA),
                    0,
                    *self._shape,
                ),
                _TuningState(),
            )
        tuning = _TuningState(
            *self._table.read_attached(version, "tuning", self._TUNING).first()
        )
        return (
            IncrementalCellTree(
                self._table.read_attached(version, "cells", CELLS_SCHEMA),
                tuning.levels,
                *self._shape,
            ),
            tuning,
        )

    def _commit(self, updates: DataFrame, batch_id: int) -> None:
        updates, (tree, tuning) = materialize(
            self._embedded(updates, batch_id)
        ), self._state(batch_id - 1)
        changed = updates.filter("NOT same_text")
        stored = self._table.read()
        unchanged = _select_vectors(stored).join(changed, "chunk_id", "left_anti")

        def get_cell_vectors(full_cells: DataFrame) -> DataFrame:
            return balanced_join(
                push_down_key_filter(unchanged, full_cells, "cell"),
                full_cells,
                ["cell"],
            )

        assignments, tree = tree.absorb(
            _select_vectors(changed).drop("cell"),
            changed.select("cell").dropna(),
            get_cell_vectors,
        )
        rows = materialize(
            updates.drop("same_text")
            .unionByName(
                self._table.read(
                    keys=assignments.join(updates, "chunk_id", "left_anti")
                )
            )
            .join(assignments.toDF("chunk_id", "place"), "chunk_id", "left")
            .withColumn("cell", expr("nvl2(vector, coalesce(place, cell), NULL)"))
        )
        tuning = tuning._replace(changes=tuning.changes + changed.count())
        num_vectors = tree.cells.filter("height = 0").agg(F.sum("size")).first()[0]
        if num_vectors and (
            tuning.changes >= RETUNE_SHARE * num_vectors or tree.levels != tuning.levels
        ):
            vectors = (
                _select_vectors(stored)
                .join(rows, "chunk_id", "left_anti")
                .union(_select_vectors(rows))
            )
            tuning = _TuningState(probes=_estimate_num_probes(vectors, tree))
            log.info(
                "A search of the %d vectors of %s visits %d cells",
                num_vectors,
                self.name,
                tuning.probes,
            )
        tuning_df = create_local_df(
            self.workspace.spark, [tuning._replace(levels=tree.levels)], self._TUNING
        )
        self._table.upsert(
            rows, batch_id, cells=tree.cells.hint("rebalance"), tuning=tuning_df
        )


def _select_vectors(rows: DataFrame) -> DataFrame:
    return rows.filter("vector IS NOT NULL").selectExpr(
        "chunk_id", "vector AS features", "cell"
    )


def _estimate_num_probes(vectors: DataFrame, cells: IncrementalCellTree) -> int:
    """Estimate the number of probes needed to reach ``TARGET_RECALL`` on synthetic queries.

    Each query has a few tokens, sampled from an equal mix of a stored chunk's token distribution and a uniform one.
    """
    rng = np.random.default_rng(0)
    sample = sample_points(vectors, "features", _TRIAL_QUESTIONS)
    chunks = sample[rng.integers(len(sample), size=_TRIAL_QUESTIONS)]
    counts = rng.multinomial(
        _TRIAL_TOKENS,
        (chunks / chunks.sum(axis=1, keepdims=True) + 1 / chunks.shape[1]) / 2,
    )
    queries = create_local_df(
        vectors.sparkSession,
        enumerate(counts.tolist()),
        "trial int, features array<double>",
    )
    return tune_beam_width(
        queries,
        vectors,
        cells.tree(),
        cells.levels,
        DEFAULT_TOP_K,
        TARGET_RECALL,
        first_guess=64,
    )
