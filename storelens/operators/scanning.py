"""A prefix scan over an array that emits a row per intermediate state, in time proportional to the array's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
)

# A fold that accumulates its states copies them all at each step. To keep accumulators small, the array is split into
# progressively shorter segments, each stored as a row with its initial state.
_SEGMENT_SIZES = (1024, 32, 1)


def explode_with_state(
    df: DataFrame,
    array_col: str,
    initial_state: Column,
    update_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Explode an array into one row per ``item``, with its index ``at`` and the ``state`` before that item.

    A null or empty array produces one row with a null item. No shuffle is needed.
    """
    other_cols = [name for name in df.columns if name != array_col]
    segments = df.select(
        *other_cols,
        lit(0).alias("at"),
        initial_state.alias("state"),
        col(array_col).alias("items"),
    )
    for length in _SEGMENT_SIZES:
        segments = segments.select(
            *other_cols, inline(_scan_segments(length, update_fn))
        )
    return segments.select(*other_cols, "at", "state", get("items", 0).alias("item"))


def _scan_segments(
    length: int, update_fn: Callable[[Column, Column], Column]
) -> Column:
    def get_segment(index: Column) -> Column:
        return F.slice("items", index * length + 1, length)

    def append_next_state(states: Column, _: Column) -> Column:
        return array_append(
            states,
            aggregate(get_segment(size(states) - 1), element_at(states, -1), update_fn),
        )

    def build_row(state: Column, index: Column) -> Column:
        offset = col("at") + index * length
        return struct(
            offset.alias("at"), state.alias("state"), get_segment(index).alias("items")
        )

    steps = expr(
        f"array_repeat(0, int((coalesce(array_size(items), 1) - 1) div {length}))"
    )
    return transform(aggregate(steps, array("state"), append_next_state), build_row)
