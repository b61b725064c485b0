"""Inventory reports: reorder lists, days of cover and assortment coverage per store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from storelens.operators.joins import balanced_join, filter_by_key_range
from storelens.plans.retail.model import IN_STORE, STOCK_DATE, STORE_FORMATS
from storelens.sources.tables import Source, read_table


def reorder_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all inventory records flagged for reorder, sorted by store name and category."""
    reorder_df = _read_reorder_inventory(spark, source).select(
        "store_id", "product_id", "quantity_on_hand", "reorder_point"
    )
    stores_df = read_table(spark, source, "stores").select(
        "store_id", "store_name", "store_type"
    )
    products_df = read_table(spark, source, "products").select(
        "product_id", "product_name", "category"
    )
    enriched_df = balanced_join(
        balanced_join(reorder_df, products_df, ["product_id"]),
        stores_df,
        ["store_id"],
        keys_like=reorder_df,
    )
    # Append the IDs to the sort key so that a large store's rows can span multiple partitions.
    return enriched_df.select(
        "store_id",
        "product_id",
        "store_name",
        "store_type",
        "product_name",
        "category",
        *reorder_df.columns[2:],
    ).orderBy("store_name", "category", "store_id", "product_id")


def stores_by_reorder_count(spark: SparkSession, source: Source) -> DataFrame:
    """Rank stores by the number of distinct products flagged for reorder."""
    # The unpartitioned window is safe because its input is aggregated to one row per physical store.
    rank_window = Window.orderBy(desc("needs_reorder_count"), "store_id")
    return (
        _read_reorder_inventory(spark, source)
        .groupBy("store_id")
        .agg(count_distinct("product_id").alias("needs_reorder_count"))
        .join(read_table(spark, source, "stores"), "store_id")
        .select(
            "store_id",
            "store_name",
            "needs_reorder_count",
            row_number().over(rank_window).alias("reorder_rank"),
        )
    )


def reorder_days_of_cover(
    spark: SparkSession, source: Source, as_of: date = STOCK_DATE, days: int = 90
) -> DataFrame:
    """Compute days of cover for each flagged product from its store's sales rate over the last ``days`` days.

    If a store-product pair has multiple flagged inventory records, the lowest quantity on hand is used.
    """
    in_period = col("order_date").between(as_of - timedelta(days=days - 1), as_of)
    orders_df = read_table(spark, source, "retail_orders").filter(
        in_period & (col("channel") == IN_STORE)
    )
    lines_df = read_table(spark, source, "order_items").select(
        "order_id", "product_id", "quantity"
    )
    units_sold_df = (
        balanced_join(
            filter_by_key_range(lines_df, orders_df, "order_id"),
            orders_df.select("order_id", "store_id"),
            ["order_id"],
        )
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        _read_reorder_inventory(spark, source)
        .groupBy("store_id", "product_id")
        .agg(F.min("quantity_on_hand").alias("quantity_on_hand"))
        .join(units_sold_df, ["store_id", "product_id"], "left")
        .selectExpr(
            "store_id",
            "product_id",
            "quantity_on_hand",
            "coalesce(units, 0) AS units_sold",
            f"if(units > 0, {days:d}D * quantity_on_hand / units, NULL) AS days_of_cover",
        )
    )


def store_assortment_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the share of the catalog that each store carries with the target for its format."""
    products_df = read_table(spark, source, "products").select("product_id")
    inventory_df = read_table(spark, source, "inventory").select(
        "store_id", "product_id"
    )
    product_counts_df = (
        balanced_join(inventory_df, products_df, ["product_id"])
        .groupBy("store_id")
        .agg(count_distinct("product_id").alias("carried"))
    )
    target_shares = [
        when(col("store_type") == name, fmt.catalog_share)
        for name, fmt in STORE_FORMATS.items()
    ]
    return (
        read_table(spark, source, "stores")
        .join(product_counts_df, "store_id", "left")
        .select(
            "store_id",
            "store_type",
            zeroifnull("carried").alias("products_carried"),
            try_divide(
                zeroifnull("carried"), products_df.agg(count("*")).scalar()
            ).alias("catalog_share"),
            coalesce(*target_shares).alias("target_share"),
        )
        .selectExpr("*", "catalog_share < target_share AS below_target")
    )


def _read_reorder_inventory(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "inventory").filter("needs_reorder")
