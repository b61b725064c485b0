"""Revenue reports.

Order lines are pre-aggregated by join key before every join, and orders are aggregated again before joining
customers or stores. This avoids skew from hot keys such as a best-selling product or a walk-in account, and
counting distinct orders or customers needs no extra shuffle. Sums skip lines whose revenue is null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    row_number,
    trunc,
)

from storelens.functions.expressions import evaluate_once
from storelens.functions.money import to_micro_units
from storelens.operators.joins import filter_by_key_range
from storelens.plans.retail.metrics import star
from storelens.plans.retail.model import (
    DIMENSIONS,
    IN_STORE,
    LINE_REVENUE,
    resolve_term,
)
from storelens.sources.tables import Source, read_table

# Maximum absolute difference allowed between an order's header total and its line revenue.
TOLERANCE = 0.01

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def aggregate_order_lines(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate order lines by ``group_cols`` into ``revenue``, ``units`` and ``lines``."""
    return (
        lines_df.alias("order_items")
        .groupBy(*group_cols)
        .agg(
            expr(f"sum({LINE_REVENUE}) AS revenue"),
            expr("sum(quantity) AS units"),
            expr("count(*) AS lines"),
        )
    )


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Total revenue per product category, highest first."""
    return (
        _product_sales(spark, source)
        .groupBy("category")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(desc("total_revenue"), "category")
    )


def top_brands_by_revenue(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` brands by revenue, with their units sold."""
    return (
        _product_sales(spark, source)
        .groupBy("brand")
        .agg(
            F.sum("units").alias("units_sold"), F.sum("revenue").alias("total_revenue")
        )
        .orderBy(_descending_rank_order("total_revenue", "brand"))
        .limit(k)
    )


def top_products_by_revenue(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue, ranked from 1. Products with the same name are ranked separately."""
    sort_cols = _descending_rank_order("total_revenue", "product_id")
    return (
        _product_sales(spark, source)
        .selectExpr("product_id", "product_name", "revenue AS total_revenue")
        .orderBy(sort_cols)
        .limit(k)
        .withColumn("revenue_rank", row_number().over(Window.orderBy(sort_cols)))
    )


def organic_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """The percentage of revenue that comes from organic products."""
    return (
        _product_sales(spark, source)
        .selectExpr(
            "coalesce(sum(revenue) FILTER (WHERE is_organic), 0) AS organic_revenue",
            "sum(revenue) AS total_revenue",
        )
        .selectExpr(
            "*", "try_divide(100 * organic_revenue, total_revenue) AS organic_pct"
        )
    )


def order_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count all orders, including those without lines."""
    return read_table(spark, source, "retail_orders").selectExpr(
        "count(*) AS order_count"
    )


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per calendar month. Orders without a date are grouped under a null month."""
    return _aggregate_monthly_revenue(_order_sales(spark, source))


def monthly_revenue_for_year(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Return monthly revenue for the given year."""
    # Unlike year(order_date), a date range predicate is pushed down to the Parquet scan.
    in_year = col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    orders_df = read_table(spark, source, "retail_orders").filter(in_year)
    lines_df = filter_by_key_range(
        read_table(spark, source, "order_items"), orders_df, "order_id"
    )
    return _aggregate_monthly_revenue(
        aggregate_order_lines(lines_df, "order_id").join(orders_df, "order_id")
    )


def revenue_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and order count per sales channel, excluding orders without lines."""
    return (
        _order_sales(spark, source)
        .groupBy("channel")
        .agg(count("*").alias("total_orders"), F.sum("revenue").alias("total_revenue"))
        .orderBy(desc("total_revenue"), "channel")
    )


def top_customers_by_spend(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customer accounts by lifetime spend."""
    return (
        _customer_sales(spark, source)
        .selectExpr(
            "customer_id",
            "first_name",
            "last_name",
            "loyalty_tier",
            "revenue AS lifetime_spend",
        )
        .orderBy(_descending_rank_order("lifetime_spend", "customer_id"))
        .limit(k)
    )


def order_value_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average order value per loyalty tier, excluding orders without lines."""
    return (
        _customer_sales(spark, source)
        .groupBy("loyalty_tier")
        .agg(
            expr("sum(orders) AS order_count"),
            expr("sum(revenue) / sum(orders) AS avg_order_value"),
        )
        .orderBy(desc("avg_order_value"), "loyalty_tier")
    )


def spending_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue and revenue per purchasing customer for each loyalty tier."""
    return (
        _customer_sales(spark, source)
        .groupBy("loyalty_tier")
        .agg(
            count("*").alias("customer_count"), F.sum("revenue").alias("total_revenue")
        )
        .selectExpr("*", "total_revenue / customer_count AS revenue_per_customer")
    )


def basket_size_by_channel_and_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average units and lines per order by sales channel and loyalty tier."""
    return (
        _customer_sales(spark, source, "channel")
        .groupBy("channel", "loyalty_tier")
        .agg(
            expr("sum(orders) AS order_count"),
            expr("coalesce(sum(units), 0) / sum(orders) AS avg_units"),
            expr("sum(lines) / sum(orders) AS avg_lines"),
        )
    )


def top_store_by_order_value(
    spark: SparkSession, source: Source, k: int = 1
) -> DataFrame:
    """Return the top ``k`` stores by average in-store order value."""
    return (
        _order_sales(spark, source)
        .filter(col("channel") == IN_STORE)
        .groupBy("store_id")
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(revenue) / count(*) AS avg_order_value"),
        )
        .join(read_table(spark, source, "stores"), "store_id")
        .select("store_id", "store_name", "order_count", "avg_order_value")
        .orderBy(_descending_rank_order("avg_order_value", "store_id"))
        .limit(k)
    )


def revenue_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by customer state and, for in-store orders, by store state.

    Each order is unpivoted into a customer row and a store row, so lines and orders are read and joined only once.
    """
    unpivot_expr = f"stack(2, 'customer', customer_id, 'store', if(channel = '{IN_STORE}', store_id, NULL))"
    customers_df = read_table(spark, source, "retail_customers").selectExpr(
        "'customer'", "customer_id", "state"
    )
    stores_df = read_table(spark, source, "stores").selectExpr(
        "'store'", "store_id", "state"
    )
    return (
        _order_sales(spark, source)
        .selectExpr(f"{unpivot_expr} AS (basis, party_id)", "revenue")
        .groupBy("basis", "party_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(
            customers_df.union(stores_df).toDF("basis", "party_id", "state"),
            ["basis", "party_id"],
        )
        .groupBy("basis", "state")
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def category_popularity_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Rank product categories by units sold within each sales channel."""
    rank_window = Window.partitionBy("channel").orderBy(
        desc("units"), asc_nulls_last("category")
    )
    return (
        _enrich_order_lines(
            spark,
            source,
            {"quantity": "quantity", "revenue": LINE_REVENUE},
            "channel",
            "category",
        )
        .groupBy("channel", "category")
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("total_revenue"))
        .withColumn("popularity_rank", row_number().over(rank_window))
    )


def distinct_buyers_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers and orders per category and month, shuffling HyperLogLog sketches instead of IDs."""
    return (
        _enrich_order_lines(
            spark,
            source,
            {"order_id": "order_id"},
            "category",
            "order_month",
            "customer_id",
        )
        .filter("order_month IS NOT NULL")
        .groupBy("category", "order_month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_estimate(hll_sketch_agg("customer_id", _SKETCH_BITS)).alias(
                "approx_buyers"
            ),
            hll_sketch_estimate(hll_sketch_agg("order_id", _SKETCH_BITS)).alias(
                "approx_orders"
            ),
        )
    )


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose header total does not reconcile with their line revenue, along with the reason."""
    finding_expr = f"""CASE WHEN booked IS NULL THEN 'no_order'
                       WHEN lines IS NULL THEN 'no_lines'
                       WHEN difference IS NULL THEN 'unknown'
                       WHEN abs(difference) > {TOLERANCE}D THEN 'differs' END"""
    headers_df = read_table(spark, source, "retail_orders").selectExpr(
        "order_id", "total_amount", "true AS booked"
    )
    return (
        aggregate_order_lines(read_table(spark, source, "order_items"), "order_id")
        .join(headers_df, "order_id", "full")
        .withColumn(
            "difference", evaluate_once(expr("round(total_amount - revenue, 4)"))
        )
        .selectExpr(
            "order_id",
            "coalesce(lines, 0) AS line_count",
            "revenue AS line_revenue",
            "total_amount",
            "difference",
            f"{finding_expr} AS finding",
        )
        .filter("finding IS NOT NULL")
    )


def _product_sales(spark: SparkSession, source: Source) -> DataFrame:
    totals_df = aggregate_order_lines(
        read_table(spark, source, "order_items"), "product_id"
    )
    return totals_df.join(read_table(spark, source, "products"), "product_id")


def _order_sales(spark: SparkSession, source: Source) -> DataFrame:
    totals_df = aggregate_order_lines(
        read_table(spark, source, "order_items"), "order_id"
    )
    return totals_df.join(read_table(spark, source, "retail_orders"), "order_id")


def _customer_sales(
    spark: SparkSession, source: Source, *extra_group_cols: str
) -> DataFrame:
    return (
        _order_sales(spark, source)
        .groupBy("customer_id", *extra_group_cols)
        .agg(
            count("*").alias("orders"),
            *(F.sum(name).alias(name) for name in ("revenue", "units", "lines")),
        )
        .join(read_table(spark, source, "retail_customers"), "customer_id")
    )


def _enrich_order_lines(
    spark: SparkSession, source: Source, columns: dict[str, str], *dimensions: str
) -> DataFrame:
    """Join order lines to dimensions, for reports that need both order and product and so cannot pre-aggregate."""
    return star(
        spark,
        source,
        "order_items",
        columns,
        [resolve_term(DIMENSIONS, name) for name in dimensions],
    )


def _aggregate_monthly_revenue(order_sales_df: DataFrame) -> DataFrame:
    return (
        order_sales_df.groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("revenue").alias("monthly_revenue"))
        .orderBy("order_month")
    )


def _descending_rank_order(amount_col: str, tiebreaker_col: str) -> list[Column]:
    return [
        to_micro_units(amount_col).desc_nulls_last(),
        asc_nulls_last(tiebreaker_col),
    ]
