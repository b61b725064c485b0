"""Deterministic random values derived from a row's key, independent of partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    date_add,
    floor,
    get,
    lit,
    ln,
    pmod,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

from storelens.functions.expressions import constant_array

_MANTISSA_BITS = 53


class SeededRandom:
    """Generate independent random values per row by hashing the seed, a stream name and the row's integer key.

    Unlike ``rand(seed)``, the values do not depend on partitioning, so results are reproducible across
    clusters and task retries.
    """

    def __init__(self, seed: int, *key: str) -> None:
        self._seed = lit(seed)
        self._key = [col(name).cast("bigint") for name in key]

    def unit(self, name: str) -> Column:
        """Sample uniformly from [0, 1)."""
        bits = xxhash64(self._seed, lit(name), *self._key)
        return shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)

    def chance(self, name: str, probability: float | Column) -> Column:
        return self.unit(name) < probability

    def uniform(self, name: str, low: float, high: float) -> Column:
        return self.unit(name) * (high - low) + low

    def integer(self, name: str, low: int | Column, high: int | Column) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return floor(self.unit(name) * (high - low + 1)) + low

    def normal(self, name: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(ln(1 - self.unit(f"{name} radius")) * -2)
        return radius * cos(self.unit(f"{name} angle") * math.tau)

    def day(self, name: str, start_date: date, end_date: date) -> Column:
        return date_add(
            lit(start_date),
            self.integer(name, 0, (end_date - start_date).days).cast("int"),
        )

    def choice(self, name: str, options: Sequence | Column) -> Column:
        """Sample an element uniformly from a list or an array column."""
        array = options if isinstance(options, Column) else constant_array(options)
        return get(array, (self.unit(name) * size(array)).cast("int"))

    def weighted(self, name: str, weights: Mapping[object, float]) -> Column:
        """Sample a key with probability proportional to its weight."""
        sample = self.unit(name) * sum(weights.values())
        *leading, last = weights
        branches = [
            when(sample < bound, value)
            for value, bound in zip(leading, accumulate(weights.values()))
        ]
        return coalesce(*branches, lit(last))


def round_robin(row_number_col: str, records: Sequence[NamedTuple]) -> Column:
    """Assign records to rows round-robin as structs, starting with the first record at row number 1."""
    structs = constant_array([record._asdict() for record in records])
    return get(structs, pmod(col(row_number_col) - 1, len(records)).cast("int"))
