"""DuckDB reference queries for the table profiles, used to cross-check the Spark jobs."""


def _rounded_mean_sql(column: str, scale: int, factor: int = 1) -> str:
    """Build SQL for a mean rounded half away from zero, using integer arithmetic on values multiplied by 1e6."""
    total = f"sum(round({column} * 1e6)::HUGEINT) * {factor * 10**scale}"
    count = f"(nullif(count({column}), 0)::HUGEINT * 1000000)"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / {10**scale}"


CUSTOMERS_BY_TIER_AND_CHANNEL = """
SELECT loyalty_tier, preferred_channel, count(*) AS customer_count FROM retail_customers GROUP BY ALL
"""

PRODUCT_CATEGORY_SUMMARY = f"""
SELECT category, count(*) AS product_count, {_rounded_mean_sql("unit_price", 2)} AS avg_price, {_rounded_mean_sql("rating", 1)} AS avg_rating
FROM products GROUP BY category
"""

BRAND_RATINGS = """
SELECT brand, count(*) AS product_count, avg(rating) AS avg_rating FROM products GROUP BY brand
"""

STORES_BY_TYPE_AND_STATE = f"""
SELECT store_type, state, count(*) AS store_count, {_rounded_mean_sql("square_footage", 0)} AS avg_sqft
FROM stores GROUP BY store_type, state
"""

ORDERS_BY_CHANNEL_AND_PAYMENT = f"""
SELECT channel, payment_method, count(*) AS order_count, {_rounded_mean_sql("total_amount", 2)} AS avg_total,
       round(sum(discount_amount::DECIMAL(28, 6)), 2)::DOUBLE AS total_discounts
FROM retail_orders GROUP BY channel, payment_method
"""

LINES_BY_CATEGORY = f"""
SELECT category, count(*) AS items_sold, {_rounded_mean_sql("order_items.unit_price", 2)} AS avg_unit_price,
       {_rounded_mean_sql("discount_pct", 1, factor=100)} AS avg_discount_pct
FROM order_items JOIN products USING (product_id) GROUP BY category
"""

INVENTORY_BY_STORE_TYPE = f"""
SELECT store_type, count(*) AS sku_count, {_rounded_mean_sql("quantity_on_hand", 0)} AS avg_qty,
       count(*) FILTER (needs_reorder) AS needs_reorder_count
FROM inventory JOIN stores USING (store_id) GROUP BY store_type
"""
