"""DuckDB reference queries for the audits, used to cross-check the Spark jobs."""

from storelens.plans.retail.audits import UNIQUE_KEYS
from storelens.plans.retail.model import RELATIONS
from storelens.sources.schemas import RETAIL_TABLES

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in RETAIL_TABLES
)

NULL_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) = count({column}) AS passed
    FROM {name}
    """ for name, table in RETAIL_TABLES.items() for column in table.columns)

DUPLICATE_KEY_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{",".join(key)}' AS key_columns,
           ((SELECT count(*) FROM {name}) - coalesce(sum(n), 0))::BIGINT AS null_key_rows,
           count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
           (coalesce(sum(n), 0) - count(*))::BIGINT AS surplus_rows
    FROM (
        SELECT count(*) AS n FROM {name}
        WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key)} GROUP BY {", ".join(key)}
    )
    """ for name, key in UNIQUE_KEYS)

ORPHAN_KEY_REPORT = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{key}' AS key_column, '{parent}' AS parent_table, count(*) AS child_rows,
           count(*) - count(child.{key}) AS null_rows,
           count(child.{key}) FILTER (parent.{key} IS NULL) AS orphan_rows,
           count(DISTINCT child.{key}) FILTER (parent.{key} IS NULL) AS orphan_keys
    FROM {child} AS child LEFT JOIN {parent} AS parent ON child.{key} = parent.{key}
    """ for child, key, parent in RELATIONS)

BUSINESS_RULE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, count(*) FILTER (NOT unknowable AND kept) AS passed_rows,
           count(*) FILTER (NOT unknowable AND NOT kept) AS failed_rows, count(*) FILTER (unknowable) AS unknown_rows
    FROM (SELECT {unknown_condition} AS unknowable, {pass_condition} AS kept FROM {table})
    """
    for name, table, unknown_condition, pass_condition in (
        (
            "channel_store",
            "retail_orders",
            "channel IS NULL",
            "(channel = 'online' AND store_id IS NULL) OR (channel = 'in-store' AND store_id IS NOT NULL)",
        ),
        (
            "quantity_range",
            "order_items",
            "quantity IS NULL",
            "quantity >= 1 AND quantity <= 5",
        ),
        (
            "discount_range",
            "order_items",
            "discount_pct IS NULL",
            "discount_pct >= 0 AND discount_pct <= 0.3",
        ),
        ("rating_range", "products", "rating IS NULL", "rating >= 1 AND rating <= 5"),
        (
            "reorder_flag",
            "inventory",
            "needs_reorder IS NULL OR quantity_on_hand IS NULL OR reorder_point IS NULL",
            "needs_reorder <> (quantity_on_hand > reorder_point)",
        ),
    )
)
