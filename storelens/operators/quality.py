"""Data-quality checks. Parquet enforces no constraints, so keys and rules are verified by queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from storelens.operators.frames import union_all


class KeyConstraintError(ValueError):
    """Raised when a key contains null or duplicate values."""


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for all tables in a single query."""
    return union_all(
        table.select(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, table in tables.items()
    )


def check_not_null(df: DataFrame) -> DataFrame:
    """Count the nulls in every column in a single pass."""
    null_counts = (
        expr(f"count_if(`{column}` IS NULL) AS `{column}`") for column in df.columns
    )
    return (
        df.agg(expr("count(*) AS _rows"), *null_counts)
        .unpivot("_rows", df.columns, "column_name", "null_count")
        .selectExpr(
            "column_name",
            "_rows AS row_count",
            "null_count",
            "null_count = 0 AS passed",
        )
    )


def check_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null, distinct and duplicate keys."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    return (
        df.groupBy(*key_cols)
        .agg(expr("count(*) AS _rows"))
        .selectExpr(
            f"coalesce(sum(_rows) FILTER (WHERE NOT ({key_not_null})), 0) AS null_key_rows",
            f"count_if({key_not_null}) AS distinct_keys",
            f"count_if({key_not_null} AND _rows > 1) AS repeated_keys",
            f"coalesce(sum(_rows - 1) FILTER (WHERE {key_not_null}), 0) AS surplus_rows",
        )
    )


def require_primary_key(df: DataFrame, key_cols: Sequence[str]) -> int:
    """Return the row count, or raise ``KeyConstraintError`` if any key is null or duplicated."""
    stats = check_primary_key(df, key_cols).first()
    if stats.null_key_rows or stats.repeated_keys:
        raise KeyConstraintError(
            f"{', '.join(key_cols)} is null in {stats.null_key_rows} rows and has {stats.repeated_keys} repeated values"
        )
    return stats.distinct_keys


def check_foreign_key(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return a one-row summary of orphaned child rows. Null keys are allowed and do not count as orphans."""
    parent_keys = parent.selectExpr(column, "true AS _known").distinct()
    is_orphan = f"{column} IS NOT NULL AND _known IS NULL"
    return (
        child.groupBy(column)
        .agg(expr("count(*) AS _rows"))
        .join(parent_keys, column, "left")
        .selectExpr(
            "coalesce(sum(_rows), 0) AS child_rows",
            f"coalesce(sum(_rows) FILTER (WHERE {column} IS NULL), 0) AS null_rows",
            f"coalesce(sum(_rows) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
            f"count_if({is_orphan}) AS orphan_keys",
        )
    )


def check_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count, in a single pass, the rows for which each named SQL condition is true, false and null."""
    outcomes = (
        struct(
            lit(name).alias("rule_name"),
            expr(f"count_if({condition}) AS passed_rows"),
            expr(f"count_if(NOT ({condition})) AS failed_rows"),
            expr(f"count_if(({condition}) IS NULL) AS unknown_rows"),
        )
        for name, condition in rules.items()
    )
    return df.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
