"""Deduplication of versioned rows to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls rank lowest in each ordering column.

    Uses an aggregation, so each task shuffles only one row per key regardless of how many versions it reads.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_winner.*")
        .select(df.columns)
    )
