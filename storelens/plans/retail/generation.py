"""Jobs that generate retail tables and publish them with table and column comments.

The ``write_`` functions take row counts or DataFrames. The ``generate_`` jobs create synthetic data sized to
match an existing table, for sharing or load tests where the real data may not be used.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from storelens.operators.frames import run_concurrently, create_local_df
from storelens.operators.quality import count_rows
from storelens.plans.retail import synthetic
from storelens.plans.retail.publishing import publish
from storelens.settings import DEFAULT_SEED, Settings
from storelens.sources.schemas import (
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
)
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)


def write_customers(
    workspace: Workspace, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    return publish(
        workspace, CUSTOMERS, synthetic.customers(workspace.spark, count, seed)
    )


def write_products(
    workspace: Workspace, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    return publish(
        workspace, PRODUCTS, synthetic.products(workspace.spark, count, seed)
    )


def write_stores(
    workspace: Workspace, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    return publish(workspace, STORES, synthetic.stores(workspace.spark, count, seed))


def write_orders(
    workspace: Workspace,
    count: int,
    customers: int,
    stores: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    return publish(
        workspace,
        ORDERS,
        synthetic.orders(workspace.spark, count, customers, stores, seed),
    )


def write_order_items(
    workspace: Workspace,
    orders: DataFrame,
    products: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    order_items_df = publish(
        workspace, ORDER_ITEMS, synthetic.order_items(orders, products, seed)
    )
    counts = _collect_row_counts(lines=order_items_df, orders=orders)
    log.info(
        "Wrote %d order lines, %.1f per order",
        counts["lines"],
        counts["lines"] / max(counts["orders"], 1),
    )
    return order_items_df


def write_inventory(
    workspace: Workspace,
    stores: DataFrame,
    products: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    df = publish(workspace, INVENTORY, synthetic.inventory(stores, products, seed))
    log.info(
        "Wrote %d stock rows, %d needing reorder",
        *df.agg(F.count("*"), count_if("needs_reorder")).first(),
    )
    return df


def write_star_schema(spark: SparkSession, settings: Settings) -> DataFrame:
    """Generate all six tables and return the row counts of the written tables.

    The four independent tables are written concurrently. Order items and inventory are written only after
    those succeed, and are derived from the persisted rows to guarantee referential integrity.
    """
    workspace = Workspace.from_settings(spark, settings)
    seed = settings.seed
    independent = {
        "customers": partial(write_customers, workspace, settings.customers, seed),
        "products": partial(write_products, workspace, settings.products, seed),
        "stores": partial(write_stores, workspace, settings.stores, seed),
        "orders": partial(
            write_orders,
            workspace,
            settings.orders,
            settings.customers,
            settings.stores,
            seed,
        ),
    }
    written = dict(zip(independent, run_concurrently(spark, independent.values())))
    dependent = {
        "order_items": partial(
            write_order_items, workspace, written["orders"], written["products"], seed
        ),
        "inventory": partial(
            write_inventory, workspace, written["stores"], written["products"], seed
        ),
    }
    written |= zip(dependent, run_concurrently(spark, dependent.values()))
    counts = _collect_row_counts(**written)
    for name in independent:
        if counts[name] != getattr(settings, name):
            raise RuntimeError(
                f"{workspace.table(name)} has {counts[name]} rows, not {getattr(settings, name)}"
            )
    report = [
        (
            name,
            workspace.stored_name(name),
            1 if name in independent else 2,
            counts[name],
        )
        for name in written
    ]
    return create_local_df(
        spark,
        report,
        "table_name string, stored_name string, phase int, row_count bigint",
    )


def generate_customers(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a synthetic customers table with the same row count as the source."""
    count = read_table(spark, source, "retail_customers").count()
    return write_customers(workspace or Workspace.scratch(spark), count, seed)


def generate_products(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a synthetic products table with the same row count as the source."""
    count = read_table(spark, source, "products").count()
    return write_products(workspace or Workspace.scratch(spark), count, seed)


def generate_stores(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a synthetic stores table with the same row count as the source."""
    count = read_table(spark, source, "stores").count()
    return write_stores(workspace or Workspace.scratch(spark), count, seed)


def generate_orders(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a synthetic orders table using the source's order, customer and store counts."""
    counts = _collect_row_counts(
        **{
            t.name: read_table(spark, source, t.source_name)
            for t in (ORDERS, CUSTOMERS, STORES)
        }
    )
    workspace = workspace or Workspace.scratch(spark)
    return write_orders(
        workspace, counts["orders"], counts["customers"], counts["stores"], seed
    )


def generate_order_items(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish synthetic order items for the source's orders, priced from its products table."""
    orders = read_table(spark, source, "retail_orders")
    products = read_table(spark, source, "products")
    return write_order_items(
        workspace or Workspace.scratch(spark), orders, products, seed
    )


def generate_inventory(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish synthetic stock levels for the source's stores and products."""
    stores = read_table(spark, source, "stores")
    products = read_table(spark, source, "products")
    return write_inventory(
        workspace or Workspace.scratch(spark), stores, products, seed
    )


def build_star_schema(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a full synthetic star schema sized to match the source, and return each table's row count."""
    workspace = workspace or Workspace.scratch(spark)
    counts = _collect_row_counts(
        **{
            t.name: read_table(spark, source, t.source_name)
            for t in (CUSTOMERS, PRODUCTS, STORES, ORDERS)
        }
    )
    return write_star_schema(spark, workspace.settings(seed=seed, **counts))


def _collect_row_counts(**tables: DataFrame) -> dict[str, int]:
    return dict(count_rows(tables).collect())
