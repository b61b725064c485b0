"""Rounded sums and means computed with decimal arithmetic.

As a double, the mean of 1.00 and 1.01 is 1.00499999..., which rounds to 1.00 instead of the
expected 1.01. Decimal sums are also independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, nullifzero

EXACT_SUM_TYPE = "decimal(38, 10)"


def exact_sum(column: str) -> Column:
    """Sum the non-null values as a decimal with scale 10.

    Casting every row to decimal costs several times as much as the rest of the scan. Doubles add integers exactly,
    so values are summed as integer ten-thousandths plus a remainder, which is zero for monetary amounts.
    """
    scaled = f"rint({column} * 1e4)"
    return expr(
        f"cast(sum({scaled}) AS decimal(26, 0)) * 0.0001 + cast(sum({column} - {scaled} / 1e4) AS decimal(28, 10))"
    )


def rounded_sum(column: str, scale: int) -> Column:
    return F.round(exact_sum(column), scale).cast("double")


def rounded_mean(column: str, scale: int) -> Column:
    return rounded_ratio(exact_sum(column), F.count(column), scale)


def rounded_ratio(total: Column, count: Column, scale: int) -> Column:
    """Divide a decimal total by a count, rounding half away from zero. Return null if the count is 0."""
    # Avoid double rounding: decimal division first rounds to six places, turning 0.0049999 into a tie. Integer
    # division gives the quotient in half units of the last decimal place, which can then be rounded exactly.
    half_units = call_function("div", total * (2 * 10**scale), nullifzero(count))
    return F.round(half_units / 2) / 10**scale


def to_micro_units(column: str) -> Column:
    """Convert a sum of doubles to whole millionths, removing floating-point error so equal amounts rank as ties."""
    return expr(f"rint({column} * 1e6)")
