"""Shared test helpers for writing small tables and comparing job results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.sources.schemas import SOURCE_SCHEMAS


def at(days: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, **offset)


def make_source_table(name: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table with the declared schema from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[Sequence | dict] | pa.Table) -> str:
    """Append one Parquet file to each named table in the folder, simulating a new batch."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_source_table(name, rows)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], label: str = "result"
) -> None:
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{label}: {len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _values_match(
            row, expected_row
        ), f"{label}: {row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    expected = run_duckdb_query(folder, sql)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_primitive(field.type) and not pa.types.is_timestamp(field.type):
            assert (
                field.type == expected_field.type
            ), f"{field.name} is {field.type} instead of {expected_field.type}"
    assert_same_rows(actual, collect_sorted_tuples(expected), folder)


def get_physical_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute a DataFrame from the ``static`` session and sum a metric across its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]
    return repr(exact_values), [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, tuple | list) and isinstance(other, tuple | list):
        return len(value) == len(other) and all(map(_values_match, value, other))
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-7)
    return value == other
