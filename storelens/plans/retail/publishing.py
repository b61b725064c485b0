"""Jobs that publish the star schema to a catalog with table and column comments, and drop its tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from storelens.operators.frames import run_concurrently, create_local_df
from storelens.operators.quality import count_rows
from storelens.sources.schemas import RETAIL_TABLES, RetailTable
from storelens.sources.tables import Source, read_checked
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Child tables come before the parent tables they reference.
DROP_ORDER = (
    "order_items",
    "inventory",
    "orders",
    "customers",
    "products",
    "stores",
    "document_chunks",
    "parsed_docs",
)

_DATA_DICTIONARY_SCHEMA = """table_name string, column_name string, ordinal int, data_type string, row_count bigint,
    table_comment string, column_comment string"""


def publish(workspace: Workspace, table: RetailTable, rows: DataFrame) -> DataFrame:
    """Create or replace one retail table, with a comment on the table and on every column."""
    bucket_by = "order_id" if "order_id" in table.columns else None
    return workspace.replace(
        table.name, rows, table.comment, table.column_comments, bucket_by
    )


def publish_tables(workspace: Workspace, source: Source) -> None:
    """Copy the six source tables unchanged. All schemas are validated before any table is replaced."""
    spark = workspace.spark
    source_dfs = run_concurrently(
        spark, (partial(read_checked, spark, source, name) for name in RETAIL_TABLES)
    )
    run_concurrently(
        spark,
        (
            partial(publish, workspace, *pair)
            for pair in zip(RETAIL_TABLES.values(), source_dfs)
        ),
    )


def build_data_dictionary(workspace: Workspace) -> DataFrame:
    """Return one row per published column, with its data type, table row count and catalog comments."""
    published_dfs = {
        name: workspace.read(table.name) for name, table in RETAIL_TABLES.items()
    }
    counts = dict(count_rows(published_dfs).collect())
    entries = []
    for name, table in RETAIL_TABLES.items():
        comment = workspace.spark.catalog.getTable(
            workspace.table(table.name)
        ).description
        for ordinal, field in enumerate(published_dfs[name].schema, start=1):
            data_type = field.dataType.simpleString()
            entries.append(
                (
                    name,
                    field.name,
                    ordinal,
                    data_type,
                    counts[name],
                    comment,
                    field.metadata.get("comment"),
                )
            )
    return create_local_df(workspace.spark, entries, _DATA_DICTIONARY_SCHEMA)


def publish_star_schema(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Load the six retail tables into the catalog with their comments, and return the data dictionary."""
    workspace = workspace or Workspace.scratch(spark)
    publish_tables(workspace, source)
    return build_data_dictionary(workspace)


def drop_tables(workspace: Workspace, names: Sequence[str] = DROP_ORDER) -> DataFrame:
    """Drop one user's tables in order, continuing on failure, and report the outcome for each table.

    The outcome is 'dropped', 'absent' or 'kept', based on the catalog state before and after. The schema and
    its other tables are not modified; those tables are reported with a null ``drop_order``.
    """
    spark = workspace.spark
    tables_before = workspace.schema_tables()
    count_tasks = (
        partial(_count_or_none, spark, f"{workspace.schema}.{table}")
        for table in tables_before
    )
    counts = dict(zip(tables_before, run_concurrently(spark, count_tasks)))
    for name in names:
        try:
            workspace.drop(name)
        except (PySparkException, Py4JJavaError):
            log.exception("Could not drop %s", workspace.table(name))
    tables_after = workspace.schema_tables()
    drop_order = {
        workspace.stored_name(name).lower(): position
        for position, name in enumerate(names, start=1)
    }
    outcomes = (
        dict.fromkeys(drop_order, "absent")
        | dict.fromkeys(tables_before, "dropped")
        | dict.fromkeys(tables_after, "kept")
    )
    report = [
        (table, drop_order.get(table), counts.get(table), outcome)
        for table, outcome in outcomes.items()
    ]
    return create_local_df(
        spark,
        report,
        "stored_name string, drop_order int, rows_before bigint, outcome string",
    )


def _count_or_none(spark: SparkSession, table: str) -> int | None:
    """Return the row count, or None on error so a corrupt or inaccessible table does not block cleanup."""
    try:
        return spark.table(table).count()
    except (PySparkException, Py4JJavaError):
        log.exception("Could not count %s", table)
        return None
