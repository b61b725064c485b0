"""Running aggregates over ordered groups that are too large for one task.

A window partitioned by group sends the whole group to one task. Instead, rows are first range-partitioned into slices
of roughly equal size by their full sort key. Each slice is scanned independently, and only one aggregate per slice goes
through the group-level window, which computes the carry-over from preceding slices. Group keys must not be null.

Each slice is processed in the partition matching its id, so the output is globally ordered without another sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    spark_partition_id,
)

from storelens.operators.frames import materialize
from storelens.session import get_shuffle_partitions

# The slice id column, added by ``assign_range_slices``. Callers that need no particular order may add their own.
SLICE_COL = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and materialize the rows with a slice id. ``order_by`` lists group columns, then sort columns.

    Spark estimates the range boundaries by sampling, so materializing keeps them consistent for every consumer.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COL, spark_partition_id())
    )


def with_row_index(
    sliced: DataFrame, output_col: str, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based row index within each group, ordered by ``order_by``, which must be unique."""
    joined, slice_window = _join_prior_slice_aggregates(
        sliced, group_by, order_by, lit(1), F.sum
    )
    row_index = expr("coalesce(_earlier, 0) - 1") + row_number().over(slice_window)
    return joined.select(*sliced.columns, row_index.alias(output_col)).drop(SLICE_COL)


def with_running_max(
    sliced: DataFrame,
    output_col: str,
    value_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running maximum of ``value_col`` within each group, including the current row."""
    joined, slice_window = _join_prior_slice_aggregates(
        sliced, group_by, order_by, value_col, F.max
    )
    return joined.select(
        *sliced.columns,
        greatest("_earlier", F.max(value_col).over(slice_window)).alias(output_col),
    ).drop(SLICE_COL)


def with_exclusive_running_sum(
    sliced: DataFrame,
    output_col: str,
    value_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running sum of ``value_col`` within each group, excluding the current row. Values must not be null."""
    joined, slice_window = _join_prior_slice_aggregates(
        sliced, group_by, order_by, value_col, F.sum
    )
    exclusive_sum = (
        expr("coalesce(_earlier, 0)")
        + F.sum(value_col).over(slice_window)
        - col(value_col)
    )
    return joined.select(*sliced.columns, exclusive_sum.alias(output_col)).drop(
        SLICE_COL
    )


def _join_prior_slice_aggregates(
    sliced: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: Column | str,
    agg_fn: Callable[[Column | str], Column],
) -> tuple[DataFrame, WindowSpec]:
    slice_key = [*group_by, SLICE_COL]
    prior_window = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates = (
        sliced.groupBy(slice_key)
        .agg(agg_fn(value_col).alias("_summary"))
        .select(*slice_key, agg_fn("_summary").over(prior_window).alias("_earlier"))
        .filter("_earlier IS NOT NULL")
    )
    frame_bounds = Window.unboundedPreceding, Window.currentRow
    slice_window = (
        Window.partitionBy("_task", *slice_key)
        .orderBy(*order_by)
        .rowsBetween(*frame_bounds)
    )
    num_partitions = get_shuffle_partitions(sliced.sparkSession)
    partitioned = sliced.withColumn(
        "_task", pmod(SLICE_COL, lit(num_partitions)).cast("int")
    ).repartitionById(num_partitions, "_task")
    # Only a slice's first group can start in an earlier slice, so the broadcast has at most one row per slice.
    return (
        partitioned.join(broadcast(prior_aggregates), slice_key, "left"),
        slice_window,
    )
