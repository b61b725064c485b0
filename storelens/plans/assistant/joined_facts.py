"""Materialize the join of a fact table with its parent tables so that multiple statements can share it.

When the parent tables are too large to broadcast, every join shuffles the whole fact table. This module joins them
once and stores the columns used by any statement, so each statement only needs to scan and aggregate its own columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from storelens.operators.frames import estimate_size_bytes
from storelens.operators.joins import balanced_join, fits_broadcast
from storelens.operators.scratch import Scratch
from storelens.plans.assistant.statements import build_from_clause, get_join_relations
from storelens.sources.tables import Source, read_table

JOINED_FACTS_VIEW = "joined_facts"

# With fewer runs, materializing is not worth the cost, since individual joins benefit from predicate pushdown.
_MIN_RUNS_FOR_SHARED_JOIN = 6


class JoinedFacts(NamedTuple):
    """A denormalized join at the grain of ``tables[0]``, with ``{table}__{column}`` and ``{table}__found`` per table."""

    tables: Sequence[str]
    rows: DataFrame

    def serves(self, tables: Sequence[str]) -> bool:
        return (
            len(tables) > 1
            and tables[0] == self.tables[0]
            and {*tables} <= {*self.tables}
        )

    def inner_join(self, tables: Sequence[str]) -> DataFrame:
        """Return the inner join of ``tables``, with one struct per table so that ``products.brand`` still resolves."""

        def build_struct_sql(table: str) -> str:
            table_cols = (
                name for name in self.rows.columns if name.startswith(f"{table}__")
            )
            return f"struct({', '.join(f'{name} AS {name.partition('__')[2]}' for name in table_cols)}) AS {table}"

        return self.rows.filter(
            " AND ".join(f"{table}__found" for table in tables)
        ).selectExpr(*map(build_struct_sql, tables))


def rewrite_with_joined_facts(sql: str, tables: Sequence[str]) -> str:
    """Rewrite a statement or query shape to read from ``JOINED_FACTS_VIEW`` instead of joining the tables itself."""
    return f"FROM {JOINED_FACTS_VIEW}".join(sql.rsplit(build_from_clause(tables), 1))


def materialize_shared_joins(
    spark: SparkSession, source: Source, runs: Sequence[Row], scratch: Scratch
) -> list[JoinedFacts]:
    """Materialize a join for each fact table that enough runs (rows with ``shape`` and ``tables``) join to its parents.

    Parent tables with duplicate join keys are excluded, as they would fan out fact rows for runs that do not use them.
    """
    shared_joins = []
    for fact_table in dict.fromkeys(run.tables[0] for run in runs):
        eligible_runs = [
            run for run in runs if run.tables[0] == fact_table and len(run.tables) > 1
        ]
        if len(eligible_runs) < _MIN_RUNS_FOR_SHARED_JOIN:
            continue
        for _, join_key, parent in get_join_relations(
            _get_referenced_tables(eligible_runs)
        ):
            if (
                not read_table(spark, source, parent)
                .groupBy(join_key)
                .count()
                .dropna()
                .filter("count > 1")
                .isEmpty()
            ):
                eligible_runs = [
                    run for run in eligible_runs if parent not in run.tables
                ]
        if len(eligible_runs) >= _MIN_RUNS_FOR_SHARED_JOIN:
            shared_joins.append(
                JoinedFacts(
                    _get_referenced_tables(eligible_runs),
                    scratch.store(_outer_join(spark, source, eligible_runs)),
                )
            )
    return shared_joins


def _get_referenced_tables(runs: Sequence[Row]) -> list[str]:
    return list(dict.fromkeys(table for run in runs for table in run.tables))


def _outer_join(spark: SparkSession, source: Source, runs: Sequence[Row]) -> DataFrame:
    relations = get_join_relations(_get_referenced_tables(runs))
    used_cols = {
        name
        for run in runs
        for name in re.findall(
            r"\w+\.\w+", rewrite_with_joined_facts(run.shape, run.tables)
        )
    }

    def denormalize(table: str, *primary_key: str) -> DataFrame:
        table_df = read_table(spark, source, table)
        parents = [
            (key, denormalize(parent, key))
            for child, key, parent in relations
            if child == table
        ]
        foreign_keys = list(dict.fromkeys(key for key, _ in parents))
        prefixed_cols = (
            f"{name} AS {table}__{name}"
            for name in table_df.columns
            if f"{table}.{name}" in used_cols
        )
        joined_df = table_df.selectExpr(
            *primary_key, *foreign_keys, f"true AS {table}__found", *prefixed_cols
        )
        # Join broadcast parents last to avoid shuffling their columns. Rows end up sorted by the largest parent's key.
        for key, parent in sorted(
            parents,
            key=lambda pair: (fits_broadcast(pair[1]), estimate_size_bytes(pair[1])),
        ):
            joined_df = balanced_join(
                joined_df, parent, [key], "left", keys_like=table_df
            )
        return joined_df.drop(*foreign_keys)

    return denormalize(runs[0].tables[0])
