"""DuckDB reference queries for the named metrics, used to cross-check the Spark jobs."""

from storelens.plans.retail.sales_sql import LINES

NAMED_MEASURE_QUERY = f"""
SELECT 1 AS request_id, category AS group_value, sum(revenue) AS measure_value
FROM {LINES} JOIN retail_orders USING (order_id) JOIN products USING (product_id)
WHERE channel = 'online' GROUP BY category
UNION ALL
SELECT 2, store_type, sum(revenue)
FROM {LINES} JOIN retail_orders USING (order_id) JOIN stores USING (store_id)
WHERE channel = 'in-store' GROUP BY store_type
UNION ALL
SELECT 3, skin_type, sum(revenue)
FROM {LINES} JOIN retail_orders USING (order_id) JOIN retail_customers USING (customer_id) GROUP BY skin_type
UNION ALL
SELECT 4, subcategory, sum(revenue) FROM {LINES} JOIN products USING (product_id) GROUP BY subcategory
"""

ORDER_LINES_WIDE = f"""
SELECT lines.*, order_date, channel, retail_orders.customer_id, retail_orders.store_id, loyalty_tier,
       retail_customers.state AS customer_state, store_type, stores.state AS store_state,
       brand, category, products.unit_price AS list_price
FROM {LINES}
LEFT JOIN retail_orders USING (order_id)
LEFT JOIN retail_customers USING (customer_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN products USING (product_id)
"""

COLUMN_SYNONYM_PROFILE = " UNION ALL ".join(
    f"""
    SELECT unnest({synonyms}) AS synonym, '{table}' AS table_name, '{column}' AS column_name,
           count({column}) AS value_count, min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value,
           avg({column}) AS avg_value
    FROM {table}
    """
    for table, column, synonyms in (
        ("inventory", "quantity_on_hand", ["stock", "inventory level", "stock level"]),
        ("order_items", "discount_pct", ["discount rate", "discount percentage"]),
        ("retail_orders", "total_amount", ["order total"]),
        ("stores", "square_footage", ["store size"]),
    )
)

GROSS_AMOUNTS = (
    "SELECT order_id, total_amount + discount_amount AS gross_amount FROM retail_orders"
)
