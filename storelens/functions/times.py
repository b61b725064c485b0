"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_micros, trunc

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def time_bucket(timestamp_col: str, length: timedelta) -> Column:
    """Return the timestamp's bucket index, counting buckets of width ``length`` from the Unix epoch."""
    epoch_micros = f"unix_micros({timestamp_col})"
    bucket_micros = to_microseconds(length)
    return expr(
        f"({epoch_micros} - pmod({epoch_micros}, {bucket_micros})) div {bucket_micros}"
    )


def utc_hour(timestamp_col: str) -> Column:
    return timestamp_micros(time_bucket(timestamp_col, HOUR) * to_microseconds(HOUR))


def utc_date(timestamp_col: str) -> Column:
    return date_from_unix_date(time_bucket(timestamp_col, DAY).cast("int"))


def utc_month(timestamp_col: str) -> Column:
    return trunc(utc_date(timestamp_col), "month")
