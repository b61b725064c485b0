"""DuckDB reference queries for cross-checking the final results of the commerce streams."""

from storelens.plans.retail.sales_sql import LINES

MONTHLY_REVENUE_STREAM = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, channel, count(*) AS line_count,
       sum(revenue) AS monthly_revenue
FROM {LINES} JOIN retail_orders USING (order_id) GROUP BY ALL
"""

INVENTORY_UPSERT_STREAM = """
SELECT * REPLACE (quantity_on_hand <= reorder_point AS needs_reorder) FROM inventory
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id
    ORDER BY last_restocked_date DESC NULLS LAST, quantity_on_hand NULLS LAST, reorder_point DESC NULLS LAST
) = 1
"""
