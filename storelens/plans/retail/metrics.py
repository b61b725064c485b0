"""Metric queries by name, with expressions and joins resolved from the semantic model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from storelens.operators.frames import union_all
from storelens.operators.joins import balanced_join
from storelens.plans.retail.model import (
    COLUMN_SYNONYMS,
    DIMENSIONS,
    FILTERS,
    LINE_REVENUE,
    MEASURES,
    Term,
    get_required_relations,
    resolve_term,
    get_join_paths,
)
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

# Default requests as (measure, dimension, filter), keyed by request id.
BENCHMARK_REQUESTS = {
    1: ("revenue", "product category", "Online Orders"),
    2: ("sales", "store_type", "In-Store Orders"),
    3: ("net revenue", "skin_type", None),
    4: ("sales", "product subcategory", None),
}

_WIDE_LINE_DIMENSIONS = (
    """order_date channel customer_id store_id loyalty_tier customer_state
    store_type store_state brand category list_price""".split()
)


def star(
    spark: SparkSession,
    source: Source,
    table: str,
    columns: Mapping[str, str],
    dimensions: Sequence[Term] = (),
    filters: Sequence[Term] = (),
    how: str = "inner",
) -> DataFrame:
    """Select named expressions from a table and join its dimensions using the model's relations.

    Only the required tables are joined, and the joins never fan out. Each parent table is joined to its own
    parents first to minimize joins on the largest table. With ``how="left"``, unmatched rows are kept unless
    a filter applies to that parent.
    """
    base_df = _filter_and_project_table(
        spark, source, table, columns, dimensions, filters
    )
    df = base_df
    for relation in get_required_relations(table, [*dimensions, *filters]):
        if relation.child == table:
            parent_dims, parent_filters = (
                _get_reachable_terms(relation.parent, terms)
                for terms in (dimensions, filters)
            )
            parent_df = star(
                spark,
                source,
                relation.parent,
                {relation.key: relation.key},
                parent_dims,
                parent_filters,
                how,
            )
            df = balanced_join(
                df,
                parent_df,
                [relation.key],
                "inner" if parent_filters else how,
                keys_like=base_df,
            )
    return df.select(
        *dict.fromkeys([*columns, *(dimension.name for dimension in dimensions)])
    )


def metric(
    spark: SparkSession,
    source: Source,
    measure_name: str,
    by: Sequence[str] = (),
    where: Sequence[str] = (),
) -> DataFrame:
    """Compute a measure as ``measure_value``, resolving the measure, dimensions and filters by name or synonym.

    A row is excluded only if it fails a filter or has no match in a required table.
    """
    measure = resolve_term(MEASURES, measure_name)
    dimensions = [resolve_term(DIMENSIONS, name) for name in by]
    filters = [resolve_term(FILTERS, name) for name in where]
    quantity_exprs = {
        name: quantity.sql for name, quantity in measure.quantities.items()
    }
    # Distinct counts are non-additive, so they cannot be pre-aggregated before the joins.
    join_fn = (
        star
        if any(quantity.distinct for quantity in measure.quantities.values())
        else _preaggregated_star
    )
    group_cols = [dimension.name for dimension in dimensions]
    return (
        join_fn(spark, source, measure.table, quantity_exprs, dimensions, filters)
        .groupBy(group_cols)
        .agg(
            *(
                expr(f"{quantity.aggregate(name)} AS {name}")
                for name, quantity in measure.quantities.items()
            )
        )
        .selectExpr(*group_cols, f"double({measure.over_totals}) AS measure_value")
    )


def named_measure_query(
    spark: SparkSession,
    source: Source,
    requests: Mapping[int, tuple[str, str, str | None]] = BENCHMARK_REQUESTS,
) -> DataFrame:
    """Run requests that each name a measure, a dimension and an optional filter, and union the results."""
    return union_all(
        metric(
            spark,
            source,
            measure_name,
            [dimension_name],
            [filter_name] if filter_name else [],
        )
        .toDF("group_value", "measure_value")
        .selectExpr(
            f"{request_id:d} AS request_id",
            "string(group_value) AS group_value",
            "measure_value",
        )
        for request_id, (measure_name, dimension_name, filter_name) in requests.items()
    )


def order_lines_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order line with order, customer, store and product columns, null for unmatched keys."""
    columns = {
        name: name for name in ("order_item_id", "order_id", "product_id", "quantity")
    }
    dimensions = [resolve_term(DIMENSIONS, name) for name in _WIDE_LINE_DIMENSIONS]
    return star(
        spark,
        source,
        "order_items",
        columns | {"revenue": LINE_REVENUE},
        dimensions,
        how="left",
    )


def column_synonym_profile(
    spark: SparkSession, source: Source, synonyms: Sequence[str] = ()
) -> DataFrame:
    """Resolve synonyms (all by default) to columns and profile each column in a single pass."""
    synonyms_by_column: dict[Term, list[str]] = {}
    for synonym in synonyms or [
        name for column in COLUMN_SYNONYMS for name in column.synonyms
    ]:
        synonyms_by_column.setdefault(
            resolve_term(COLUMN_SYNONYMS, synonym), []
        ).append(synonym)
    return union_all(
        read_table(spark, source, column.table)
        .selectExpr(
            f"'{column.table}' AS table_name",
            f"'{column.name}' AS column_name",
            f"count({column.sql}) AS value_count",
            f"double(min({column.sql})) AS min_value",
            f"double(max({column.sql})) AS max_value",
            f"avg({column.sql}) AS avg_value",
        )
        .select(explode(lit(names)).alias("synonym"), "*")
        for column, names in synonyms_by_column.items()
    )


def register_add_numbers(
    spark: SparkSession, workspace: Workspace | None = None
) -> str:
    """Create or replace the SQL UDF that adds two doubles, and return its name.

    If a workspace is given, the function is persisted in its schema so other sessions and tools can use it.
    """
    if workspace:
        workspace.ensure_schema()
    scope, name = (
        ("", f"{workspace.schema}.add_numbers")
        if workspace
        else ("TEMPORARY", "add_numbers")
    )
    spark.sql(
        f"CREATE OR REPLACE {scope} FUNCTION {name}(a DOUBLE, b DOUBLE) RETURNS DOUBLE RETURN a + b"
    )
    return name


def sql_function_tool(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Compute each order's pre-discount amount using a registered SQL UDF that Catalyst inlines."""
    function_name = register_add_numbers(spark, workspace)
    orders = read_table(spark, source, "retail_orders")
    return orders.selectExpr(
        "order_id", f"{function_name}(total_amount, discount_amount) AS gross_amount"
    )


def _preaggregated_star(
    spark: SparkSession,
    source: Source,
    table: str,
    sums: Mapping[str, str],
    dimensions: Sequence[Term],
    filters: Sequence[Term],
) -> DataFrame:
    """Join like ``star``, but pre-aggregate additive values by join key to avoid skew."""
    df = _filter_and_project_table(spark, source, table, sums, dimensions, filters)
    relations = get_required_relations(table, [*dimensions, *filters])
    for index, relation in enumerate(relations):
        parent_dims, parent_filters = (
            _get_reachable_terms(relation.parent, terms)
            for terms in (dimensions, filters)
        )
        parent_df = _filter_and_project_table(
            spark,
            source,
            relation.parent,
            {relation.key: relation.key},
            parent_dims,
            parent_filters,
        )
        if any(remaining.key in df.columns for remaining in relations[index + 1 :]):
            # Few rows share both join keys, so pre-aggregating would add a full shuffle with little reduction.
            df = balanced_join(df, parent_df, [relation.key])
        else:
            group_cols = [column for column in df.columns if column not in sums]
            df = (
                df.groupBy(group_cols)
                .agg(*(F.sum(name).alias(name) for name in sums))
                .join(parent_df, relation.key)
            )
        if all(dimension.name != relation.key for dimension in dimensions):
            df = df.drop(relation.key)
    return df


def _filter_and_project_table(
    spark: SparkSession,
    source: Source,
    table: str,
    columns: Mapping[str, str],
    dimensions: Sequence[Term],
    filters: Sequence[Term],
) -> DataFrame:
    """Read a table, apply its filters, and select the required foreign keys, its dimensions and ``columns``."""
    df = read_table(spark, source, table)
    for condition in filters:
        if condition.table == table:
            df = df.filter(condition.sql)
    join_keys = {
        r.key: r.key
        for r in get_required_relations(table, [*dimensions, *filters])
        if r.child == table
    }
    projection = (
        join_keys
        | {d.name: d.sql for d in dimensions if d.table == table}
        | dict(columns)
    )
    return df.selectExpr(*(f"{sql} AS {name}" for name, sql in projection.items()))


def _get_reachable_terms(table: str, terms: Sequence[Term]) -> list[Term]:
    return [term for term in terms if term.table in get_join_paths(table)]
