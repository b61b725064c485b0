"""Data quality audits of the six retail tables: row counts, nulls, keys, referential integrity and business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storelens.operators import quality
from storelens.operators.frames import union_all
from storelens.plans.retail.model import IN_STORE, ONLINE, RELATIONS
from storelens.sources.schemas import RETAIL_TABLES
from storelens.sources.tables import Source, read_table

UNIQUE_KEYS = (
    *((name, table.key) for name, table in RETAIL_TABLES.items()),
    ("retail_customers", ("email",)),
)

# A row counts as unknown if the rule's condition evaluates to null.
BUSINESS_RULES = {
    "retail_orders": {
        "channel_store": f"channel = if(store_id IS NULL, '{ONLINE}', '{IN_STORE}')"
    },
    "order_items": {
        "quantity_range": "quantity BETWEEN 1 AND 5",
        "discount_range": "discount_pct BETWEEN 0 AND 0.30D",
    },
    "products": {"rating_range": "rating BETWEEN 1 AND 5"},
    "inventory": {
        "reorder_flag": "needs_reorder = (quantity_on_hand <= reorder_point)"
    },
}


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each retail table."""
    return quality.count_rows(_tables(spark, source))


def null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each column of the retail tables."""
    return union_all(
        _with_labels(
            quality.check_not_null(read_table(spark, source, name)), table_name=name
        )
        for name in RETAIL_TABLES
    )


def duplicate_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report null and duplicate values for each primary or unique key."""
    return union_all(
        _with_labels(
            quality.check_primary_key(read_table(spark, source, name), key),
            table_name=name,
            key_columns=",".join(key),
        )
        for name, key in UNIQUE_KEYS
    )


def orphan_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report orphaned foreign keys for each declared relationship."""
    tables = _tables(spark, source)
    return union_all(
        _with_labels(
            quality.check_foreign_key(tables[child], tables[parent], key),
            child_table=child,
            key_column=key,
            parent_table=parent,
        )
        for child, key, parent in RELATIONS
    )


def business_rule_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the passed, failed and unknown rows for each business rule."""
    return union_all(
        quality.check_rules(read_table(spark, source, name), rules)
        for name, rules in BUSINESS_RULES.items()
    )


def _tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return {name: read_table(spark, source, name) for name in RETAIL_TABLES}


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")
