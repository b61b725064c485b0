"""Merkle manifest: a single root digest for a dataset, plus a short inclusion proof for each row.

A row's leaf is the SHA-256 of its fields, each encoded as ``-`` if null and otherwise as its byte length, a colon and
its value. Within each language, leaves are sorted by id and every ``fanout`` consecutive nodes are hashed into a
parent until one node remains, the language's subroot. The subroots, sorted by language, are hashed into the root in
the same way. All digests are lowercase hex strings.

Each level is built by one aggregation that pivots a parent's children into one column per slot. Hashing the
concatenated columns gives the parent's digest, and the columns other than a child's own are its siblings. Group size
is bounded by the fanout, and texts are hashed without being shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from storelens.folders import get_checkpoint_dir
from storelens.llm.scratch import Scratch
from storelens.operators.frames import materialize, create_local_df, union_all
from storelens.operators.joins import balanced_join, null_safe_semi_join
from storelens.operators.running import assign_range_slices, with_row_index

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8

_ROWS, _LANGUAGES = "rows", "languages"
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_METADATA_SCHEMA = (
    "fields array<string>, fanout int, row_levels int, language_levels int"
)


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    def encode_field(value: Column) -> Column:
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha2(
        concat(*(encode_field(col(name).cast("string")) for name in fields)), 256
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its ``before`` and ``after`` siblings at each level. Null if the leaf is null."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest stored in a directory, with one Parquet table per tree level."""

    spark: SparkSession
    folder: str
    fields: Sequence[str]
    fanout: int
    row_levels: int
    language_levels: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        fields: Sequence[str] = DEFAULT_FIELDS,
        fanout: int = FANOUT,
    ) -> Manifest:
        """Write the documents' manifest to a new directory, by default under the shared checkpoint directory.

        In every field, null hashes differently from any other value, including the empty string. Null languages and
        null ids sort first. Rows with the same id are ordered by leaf digest, and each duplicate row gets its own leaf.
        Texts are never truncated, columns outside ``fields`` are not hashed, and empty input has no entries or root.
        """
        if fanout < 2:
            raise ValueError("A parent needs room for at least two children")
        spark = documents.sparkSession
        folder = folder or f"{get_checkpoint_dir(spark)}/manifest-{uuid.uuid4().hex}"
        with Scratch(spark) as scratch:
            # Wrap the language in a struct to make it a null-safe join key.
            leaves = documents.select(
                struct("lang").alias("tree"),
                "doc_id",
                leaf_digest(fields).alias("digest"),
            )
            row_levels = _write_merkle_levels(
                scratch.store(leaves), ["doc_id", "digest"], f"{folder}/{_ROWS}", fanout
            )
        language_levels = _write_merkle_levels(
            _get_subtree_roots(row_levels),
            ["language"],
            f"{folder}/{_LANGUAGES}",
            fanout,
        )
        metadata = list(fields), fanout, len(row_levels), len(language_levels)
        # Write the metadata last so that an incomplete manifest cannot be opened.
        create_local_df(spark, [metadata], _METADATA_SCHEMA).write.parquet(
            f"{folder}/shape"
        )
        return cls(spark, folder, *metadata)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        return cls(
            spark,
            folder,
            *spark.read.schema(_METADATA_SCHEMA).parquet(f"{folder}/shape").first(),
        )

    def root(self) -> str | None:
        return (
            self._levels(_LANGUAGES, self.language_levels)[-1]
            .agg(F.max("digest"))
            .first()[0]
        )

    def proofs(self) -> DataFrame:
        """Return each entry's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` (see ``compute_root_from_proof``)."""
        levels = self._levels(_ROWS, self.row_levels)
        return self._proven(levels[0], levels[1:])

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return ``proofs`` plus the ``folded_root`` recomputed from ``documents`` and a ``verified`` flag.

        Each entry is checked against an identical row, falling back to the row with the same id and the smallest leaf.
        If neither exists, ``folded_root`` is null. Use ``unlisted`` to find rows that appear only in ``documents``.
        """
        entries, *upper_levels = self._levels(_ROWS, self.row_levels)
        actual_leaves = materialize(
            documents.select(
                struct("doc_id").alias("id"), leaf_digest(self.fields).alias("digest")
            )
        )
        actual_digests = actual_leaves.selectExpr(
            "digest", "digest AS equal"
        ).distinct()
        min_digest_by_id = actual_leaves.groupBy("id").agg(
            F.min("digest").alias("namesake")
        )
        entries = entries.withColumn("id", struct("doc_id"))
        joined = balanced_join(
            balanced_join(entries, actual_digests, ["digest"], "left"),
            min_digest_by_id,
            ["id"],
            "left",
            entries,
        )
        joined = joined.withColumn("claim", coalesce("equal", "namesake"))
        recomputed = self._proven(joined, upper_levels, "claim").withColumn(
            "folded_root", compute_root_from_proof("claim", "proof")
        )
        return recomputed.drop("claim").withColumn(
            "verified", expr("folded_root <=> root")
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the distinct ``(doc_id, leaf)`` pairs of ``documents`` that are not in the manifest."""
        manifest_leaves = (
            self._levels(_ROWS, 1)[0].selectExpr("digest AS leaf").distinct()
        )
        actual_leaves = documents.select(
            "doc_id", leaf_digest(self.fields).alias("leaf")
        ).distinct()
        return actual_leaves.join(manifest_leaves, "leaf", "left_anti").select(
            actual_leaves.columns
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return ``(doc_id, change)`` for each 'added', 'removed' or 'changed' id, reading only the two manifests.

        Leaves are compared only for languages whose subroots differ. An id is changed if any of its rows or its row
        count differs. All null ids are treated as one id. Identical manifests, including empty ones, produce no rows.
        """
        if list(previous.fields) != list(self.fields):
            raise ValueError(
                f"Leaves of {list(previous.fields)} cannot be compared with leaves of {list(self.fields)}"
            )
        levels_by_side = {
            1: self._levels(_ROWS, self.row_levels),
            -1: previous._levels(_ROWS, previous.row_levels),
        }
        subroot_counts = (
            union_all(_get_subtree_roots(levels) for levels in levels_by_side.values())
            .groupBy("language", "digest")
            .count()
        )
        changed_trees = subroot_counts.filter("count = 1").selectExpr(
            "language AS tree"
        )
        leaves = union_all(
            balanced_join(levels[0], changed_trees.distinct(), ["tree"]).selectExpr(
                "doc_id", "digest", f"{side} AS side"
            )
            for side, levels in levels_by_side.items()
        )
        count_deltas = leaves.groupBy("doc_id", "digest").agg(
            F.sum("side").alias("surplus")
        )
        affected_ids = materialize(
            count_deltas.filter("surplus <> 0").select("doc_id").distinct()
        )
        # Check all leaves, since an affected id may also have rows in an unchanged language.
        affected_rows = union_all(
            null_safe_semi_join(levels[0], affected_ids, ["doc_id"]).selectExpr(
                "doc_id", f"{side} AS side"
            )
            for side, levels in levels_by_side.items()
        )
        change_expr = "CASE WHEN min(side) > 0 THEN 'added' WHEN max(side) < 0 THEN 'removed' ELSE 'changed' END AS change"
        return affected_rows.groupBy("doc_id").agg(expr(change_expr))

    def _levels(self, subdir: str, num_levels: int) -> list[DataFrame]:
        return [
            self.spark.read.parquet(f"{self.folder}/{subdir}/{level}")
            for level in range(num_levels)
        ]

    def _proven(
        self, entries: DataFrame, upper_levels: Sequence[DataFrame], *extra_cols: str
    ) -> DataFrame:
        subroot_proofs = _with_proofs(
            self._levels(_LANGUAGES, self.language_levels), self.fanout
        )
        subroot_proofs = materialize(
            subroot_proofs.selectExpr(
                "language AS tree", "digest AS subroot", "root", "proof"
            )
        )
        leaf_proofs = _with_proofs(
            [entries, *upper_levels], self.fanout, subroot_proofs
        )
        return leaf_proofs.selectExpr(
            "doc_id", "digest AS leaf", "subroot", "root", "proof", *extra_cols
        )


def _get_subtree_roots(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the root of each language's subtree as a leaf of the top-level tree."""
    return union_all(
        level.filter("width = 1").selectExpr("0 AS tree", "tree AS language", "digest")
        for level in levels
    )


def _slots(fanout: int) -> list[str]:
    return [f"slot_{slot}" for slot in range(fanout)]


def _write_merkle_levels(
    leaves: DataFrame, order_by: Sequence[str], folder: str, fanout: int
) -> list[DataFrame]:
    """Build and write the levels of each ``tree`` bottom-up. ``width`` is the tree's node count at that level."""

    def write_and_reload(df: DataFrame, name: int | str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    widths = write_and_reload(
        leaves.groupBy("tree").agg(count("*").alias("width")), "widths"
    )
    max_width = widths.agg(F.max("width")).first()[0] or 0
    indexed_leaves = with_row_index(
        assign_range_slices(leaves, ["tree", *order_by]), "position", ["tree"], order_by
    )
    levels = [
        write_and_reload(
            balanced_join(indexed_leaves, widths, ["tree"], keys_like=leaves), 0
        )
    ]
    node_slot = col("position") % fanout
    pivot_exprs = [
        F.max(when(node_slot == slot, col("digest"))).alias(name)
        for slot, name in enumerate(_slots(fanout))
    ]
    parent_keys = expr(f"position div {fanout} AS position"), expr(
        f"(width + {fanout - 1}) div {fanout} AS width"
    )
    while fanout ** (len(levels) - 1) < max_width:
        parents = (
            levels[-1]
            .filter("width > 1")
            .groupBy("tree", *parent_keys)
            .agg(*pivot_exprs)
        )
        levels.append(
            write_and_reload(
                parents.withColumn("digest", sha2(concat_ws("", *_slots(fanout)), 256)),
                len(levels),
            )
        )
    return levels


def _with_proofs(
    levels: Sequence[DataFrame], fanout: int, subroot_proofs: DataFrame | None = None
) -> DataFrame:
    """Return the leaf level with ``root`` and ``proof``. Subtree roots inherit these from ``subroot_proofs``, if given.

    Proofs are propagated from parents to children, so the full leaf proofs are never shuffled.
    """
    slot_cols = _slots(fanout)
    node_slot = col("position") % fanout
    left_siblings = concat_ws(
        "", *(when(node_slot > slot, col(name)) for slot, name in enumerate(slot_cols))
    )
    right_siblings = concat_ws(
        "", *(when(node_slot < slot, col(name)) for slot, name in enumerate(slot_cols))
    )
    extended_proof = concat(
        array(struct(left_siblings.alias("before"), right_siblings.alias("after"))),
        "proof",
    )
    inherited_cols = (
        ["root", "proof"] if subroot_proofs is None else subroot_proofs.columns[1:]
    )
    proofs = None
    for nodes in reversed(levels):
        nodes = (
            nodes.withColumn("children", struct(*slot_cols)).drop(*slot_cols)
            if slot_cols[0] in nodes.columns
            else nodes
        )
        level_proofs = nodes.filter("width = 1")
        if subroot_proofs is None:
            level_proofs = level_proofs.selectExpr(
                "*", "digest AS root", f"CAST(array() AS {_PROOF_TYPE}) AS proof"
            )
        else:
            level_proofs = level_proofs.join(subroot_proofs, "tree")
        if proofs is not None:
            parents = proofs.select(
                "tree", col("position").alias("parent"), "children.*", *inherited_cols
            )
            children = nodes.withColumn("parent", expr(f"position div {fanout}")).join(
                parents, ["tree", "parent"]
            )
            level_proofs = level_proofs.unionByName(
                children.withColumn("proof", extended_proof).select(
                    level_proofs.columns
                )
            )
        proofs = level_proofs
    return proofs
