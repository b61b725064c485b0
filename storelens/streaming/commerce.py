"""Streaming jobs that update revenue totals and stock levels as order lines and stock counts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from storelens.functions.money import EXACT_SUM_TYPE, exact_sum
from storelens.operators.joins import filter_by_key_buckets
from storelens.operators.latest import latest_per_key
from storelens.plans.retail.sales import aggregate_order_lines
from storelens.sources.keyed_table import KeyedTable
from storelens.sources.schemas import INVENTORY
from storelens.sources.tables import read_table
from storelens.sources.workspace import Workspace
from storelens.streaming.runner import BATCH_BYTES, process_new_batches

MONTHLY_REVENUE = "monthly_revenue"
CURRENT_STOCK = "current_stock"


def monthly_revenue_stream(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally aggregate order line revenue by order month and channel.

    Totals are stored as decimals, so the result does not depend on how lines are split into micro-batches.
    """
    workspace = workspace or Workspace.scratch(spark)
    key_cols = ["order_month", "channel"]
    schema = f"order_month date, channel string, lines bigint, revenue {EXACT_SUM_TYPE}"
    revenue_table = KeyedTable(spark, workspace.path(MONTHLY_REVENUE), schema, key_cols)
    orders_df = read_table(spark, source, "retail_orders").withColumn(
        "order_month", trunc("order_date", "month")
    )

    def upsert_revenue(lines_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            aggregate_order_lines(lines_df, "order_id")
            .join(filter_by_key_buckets(orders_df, lines_df, "order_id"), "order_id")
            .groupBy(key_cols)
            .agg(F.sum("lines").alias("lines"), exact_sum("revenue").alias("revenue"))
        )
        grouped = increments_df.unionByName(revenue_table.read()).groupBy(key_cols)
        revenue_table.upsert(
            grouped.agg(
                F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
            ),
            batch_id,
        )

    columns = ["order_id", "quantity", "unit_price", "discount_pct"]
    process_new_batches(
        workspace,
        MONTHLY_REVENUE,
        source,
        "order_items",
        columns,
        upsert_revenue,
        batch_bytes,
    )
    return revenue_table.read().selectExpr(
        *key_cols, "lines AS line_count", "double(revenue) AS monthly_revenue"
    )


def inventory_upsert_stream(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert one inventory record per store and product, recomputing its reorder flag.

    Keeps the record with the latest restock date. Ties are broken conservatively: lower stock first, then higher
    reorder point.
    """
    workspace = workspace or Workspace.scratch(spark)
    key_cols = ["store_id", "product_id"]
    columns = [*key_cols, "quantity_on_hand", "reorder_point", "last_restocked_date"]
    stock_table = KeyedTable(
        spark, workspace.path(CURRENT_STOCK), INVENTORY.ddl, key_cols
    )
    order_cols = [
        "last_restocked_date",
        expr("-bigint(quantity_on_hand)"),
        "reorder_point",
    ]

    def upsert_stock(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_key(
            batch_df.union(stock_table.read(keys=batch_df).select(columns)),
            key_cols,
            order_cols,
        )
        stock_table.upsert(
            latest_df.selectExpr(
                "*", "quantity_on_hand <= reorder_point AS needs_reorder"
            ),
            batch_id,
        )

    process_new_batches(
        workspace,
        CURRENT_STOCK,
        source,
        "inventory",
        columns,
        upsert_stock,
        batch_bytes,
    )
    return stock_table.read()
