"""Skew-resistant equi-joins and join key filters."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from storelens.operators.frames import estimate_size_bytes
from storelens.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. It affects only how work is distributed, never the join result.
_SKEW_SAMPLE_FRACTION = 0.05


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    many_to_many: bool = False,
) -> DataFrame:
    """Run an inner or left join that spreads hot keys, including the null key, across several tasks.

    If the right side is under the session's broadcast threshold, this is a plain join, which Spark runs without a
    shuffle. Otherwise it uses ``salted_join``. AQE skew handling is not enough here, as Spark skips it when one side
    is the output of an aggregation on the join key.
    """
    _validate_salted_join_type(how, many_to_many)
    if fits_broadcast(right):
        return left.join(right, list(on), how)
    return salted_join(left, right, on, how, keys_like, many_to_many)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    many_to_many: bool = False,
) -> DataFrame:
    """Join two DataFrames, salting each hot key of the left side in proportion to its row count.

    The key's right rows are replicated for each salt value. With ``many_to_many`` the right side is salted as well.

    Detecting hot keys takes an extra scan of the key columns. Pass ``keys_like`` to scan a cheaper DataFrame
    with the same keys as ``left``.
    """
    _validate_salted_join_type(how, many_to_many)
    on = list(on)
    left_salt_counts = get_hot_key_salt_counts(
        left if keys_like is None else keys_like, on, many_to_many
    )
    right_salt_counts = (
        get_hot_key_salt_counts(right, on, many_to_many) if many_to_many else {}
    )
    salt_cols = []
    if left_salt_counts:
        left, right = _add_salt(left, right, on, left_salt_counts, "_left_lane")
        salt_cols.append("_left_lane")
    if right_salt_counts:
        right, left = _add_salt(right, left, on, right_salt_counts, "_right_lane")
        salt_cols.append("_right_lane")
    return left.join(right, on + salt_cols, how).drop(*salt_cols)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_hot_key_salt_counts(
    df: DataFrame, key_cols: Sequence[str], many_to_many: bool = False
) -> dict[int, int]:
    """Return the number of salt buckets by key hash, for keys that would fill over half a shuffle partition.

    At most two keys per shuffle partition can be that large, which bounds the rows collected to the driver.

    In a small DataFrame any sampled key looks hot. With ``many_to_many`` each bucket replicates many rows of the other
    side, so a key's bucket count is then capped at its sampled row count.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = (
        df.select(_key_hash(key_cols))
        .sample(fraction=_SKEW_SAMPLE_FRACTION, seed=0)
        .rollup("_key_hash")
        .count()
    )
    # The rollup's grand total has a null key, so it sorts first even on a tie.
    top_counts = dict(
        counts.orderBy(desc("count"), "_key_hash").take(2 * num_partitions + 1)
    )
    total = top_counts.pop(None, 0)
    fill_ratios = {
        key_hash: count * num_partitions / total
        for key_hash, count in top_counts.items()
    }
    # Each salt bucket is an eighth of a partition, so a few hashing to the same partition do not cause skew.
    salt_counts = {
        key_hash: math.ceil(ratio * 8)
        for key_hash, ratio in fill_ratios.items()
        if ratio > 0.5
    }
    if many_to_many:
        return {
            key_hash: min(count, top_counts[key_hash])
            for key_hash, count in salt_counts.items()
            if top_counts[key_hash] > 1
        }
    return salt_counts


def filter_by_key_range(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is outside the min/max key range of ``other`` and so cannot match in a join.

    When ids increase over time, this keeps most older rows out of the shuffle of a join with recent ones. The
    bounds are collected eagerly, so that they are pushed down as literals and the scan can skip whole files.
    """
    min_key, max_key = other.agg(F.min(key), F.max(key)).first()
    return df.filter((col(key) >= lit(min_key)) & (col(key) <= lit(max_key)))


def filter_by_key_buckets(
    df: DataFrame, other: DataFrame, key: str, num_buckets: int = 32
) -> DataFrame:
    """Filter on an integer key like ``filter_by_key_range``, but stay selective when there are outlier keys.

    The key range of ``other`` is split into equal-width buckets, and each non-empty bucket gives one min/max range.
    """
    keys = other.select(key).dropna()
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return df.limit(0)
    bucket = expr(f"{key} div {(max_key - min_key) // num_buckets + 1}")
    bounds = keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return df.filter(
        " OR ".join(
            f"({key} >= {low}L AND {key} <= {high}L)" for _, low, high in sorted(bounds)
        )
    )


def collect_distinct_values(
    df: DataFrame, column: Column | str, max_values: int
) -> list | None:
    """Return the distinct non-null values, or None if there are more than ``max_values``."""
    values = (
        df.select(column)
        .toDF("value")
        .dropna()
        .distinct()
        .limit(max_values + 1)
        .toArrow()["value"]
    )
    return values.to_pylist() if len(values) <= max_values else None


def isin_literals(column: str, values: Sequence[int] | Sequence[str]) -> Column:
    """Build an IN predicate for thousands of values, avoiding the JVM call per value that ``isin`` makes.

    Strings are hex-encoded to prevent SQL injection.
    """
    literals = (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value:d}"
        for value in values
    )
    return expr(f"{column} IN ({', '.join(literals)})" if values else "false")


def push_down_key_filter(
    df: DataFrame, other: DataFrame, key: str, max_keys: int = 10_000
) -> DataFrame:
    """Push the keys of ``other`` down to the scan if there are at most ``max_keys``. The caller must still join."""
    values = collect_distinct_values(other, key, max_keys)
    return df if values is None else df.filter(isin_literals(key, values))


def null_safe_semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys``, using null-safe equality."""
    return _filter_by_keys(df, keys, on, "left_semi")


def null_safe_anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``keys``, using null-safe equality."""
    return _filter_by_keys(df, keys, on, "left_anti")


def _filter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = keys.selectExpr(
        *(f"{column} AS _key_{column}" for column in on)
    ).distinct()
    return df.join(
        distinct_keys,
        expr(" AND ".join(f"{column} <=> _key_{column}" for column in on)),
        how,
    )


def _validate_salted_join_type(how: str, many_to_many: bool) -> None:
    if how not in ("inner", "left") or (many_to_many and how != "inner"):
        raise ValueError(f"A {how} join cannot be split into lanes this way")


def _key_hash(key_cols: Sequence[str]) -> Column:
    # Hash keys as strings, so that sides with different key types (int and bigint) get the same salt counts.
    return xxhash64(*(col(column).cast("string") for column in key_cols)).alias(
        "_key_hash"
    )


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    key_cols: Sequence[str],
    salt_counts: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    # Map lookups in Spark are linear scans, so build the literal as a hash table of many small maps.
    slots: list[list[str]] = [[] for _ in salt_counts]
    for key_hash, count in salt_counts.items():
        slots[key_hash % len(slots)].append(f"{key_hash}L, {count}L")
    lookup = expr(
        "array(" + ", ".join(f"map({', '.join(entries)})" for entries in slots) + ")"
    )
    count = coalesce(
        try_element_at(
            lookup[pmod(_key_hash(key_cols), lit(len(slots)))], _key_hash(key_cols)
        ),
        lit(1),
    )

    # Derive the salt from the row's integer columns, which usually include an id, and its input partition id, which
    # spreads exact duplicates. Unlike a random salt, both stay the same when a lost task is retried.
    integer_cols = [
        f"`{field.name}`"
        for field in skewed.schema
        if isinstance(field.dataType, IntegralType)
    ]
    return (
        skewed.withColumn(
            salt_col, pmod(xxhash64(*integer_cols, spark_partition_id()), count)
        ),
        replicated.withColumn(salt_col, explode(sequence(lit(0), count - 1))),
    )
