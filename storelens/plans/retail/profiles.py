"""Value distribution profiles of the retail tables, used as a sanity check after a load or a generator run.

Strings are grouped without normalization and nulls form their own group, so inconsistent spellings and
missing values appear as separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, desc

from storelens.functions.money import (
    exact_sum,
    rounded_mean,
    rounded_ratio,
    rounded_sum,
)
from storelens.sources.tables import Source, read_table


def customers_by_tier_and_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers by loyalty tier and preferred channel."""
    return (
        read_table(spark, source, "retail_customers")
        .groupBy("loyalty_tier", "preferred_channel")
        .agg(count("*").alias("customer_count"))
        .orderBy("loyalty_tier", "preferred_channel")
    )


def product_category_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product count, mean list price and mean rating per category."""
    return (
        read_table(spark, source, "products")
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            rounded_mean("unit_price", 2).alias("avg_price"),
            rounded_mean("rating", 1).alias("avg_rating"),
        )
        .orderBy(desc("product_count"), "category")
    )


def brand_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product count and mean rating per brand, sorted by rating descending."""
    return (
        read_table(spark, source, "products")
        .groupBy("brand")
        .agg(count("*").alias("product_count"), avg("rating").alias("avg_rating"))
        .orderBy(desc("avg_rating"), "brand")
    )


def stores_by_type_and_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the store count and mean square footage by store type and state."""
    return (
        read_table(spark, source, "stores")
        .groupBy("store_type", "state")
        .agg(
            count("*").alias("store_count"),
            rounded_mean("square_footage", 0).alias("avg_sqft"),
        )
        .orderBy("store_type", desc("store_count"), "state")
    )


def orders_by_channel_and_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count, mean order total and total discounts by channel and payment method."""
    return (
        read_table(spark, source, "retail_orders")
        .groupBy("channel", "payment_method")
        .agg(
            count("*").alias("order_count"),
            rounded_mean("total_amount", 2).alias("avg_total"),
            rounded_sum("discount_amount", 2).alias("total_discounts"),
        )
        .orderBy("channel", desc("order_count"), "payment_method")
    )


def lines_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order line count, mean sale price and mean discount percentage per category."""
    product_totals_df = (
        read_table(spark, source, "order_items")
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            exact_sum("unit_price").alias("prices"),
            count("unit_price").alias("price_values"),
            exact_sum("discount_pct").alias("discounts"),
            count("discount_pct").alias("discount_values"),
        )
    )
    return (
        product_totals_df.join(read_table(spark, source, "products"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("lines").alias("items_sold"),
            rounded_ratio(F.sum("prices"), F.sum("price_values"), 2).alias(
                "avg_unit_price"
            ),
            rounded_ratio(F.sum("discounts") * 100, F.sum("discount_values"), 1).alias(
                "avg_discount_pct"
            ),
        )
        .orderBy(desc("items_sold"), "category")
    )


def inventory_by_store_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inventory row count, mean quantity on hand and count flagged for reorder per store type."""
    store_totals_df = (
        read_table(spark, source, "inventory")
        .groupBy("store_id")
        .agg(
            count("*").alias("items"),
            F.sum("quantity_on_hand").alias("stock"),
            count("quantity_on_hand").alias("stock_values"),
            count_if("needs_reorder").alias("flagged"),
        )
    )
    return (
        store_totals_df.join(read_table(spark, source, "stores"), "store_id")
        .groupBy("store_type")
        .agg(
            F.sum("items").alias("sku_count"),
            rounded_ratio(exact_sum("stock"), F.sum("stock_values"), 0).alias(
                "avg_qty"
            ),
            F.sum("flagged").alias("needs_reorder_count"),
        )
        .orderBy(desc("sku_count"), "store_type")
    )
