"""DuckDB reference queries for the revenue reports, used to cross-check the Spark jobs."""

LINES = """(
    SELECT order_item_id, order_id, product_id, quantity, unit_price * quantity * (1 - discount_pct) AS revenue
    FROM order_items
) AS lines"""
_LINES_WITH_PRODUCT = f"{LINES} JOIN products USING (product_id)"
_LINES_WITH_ORDER = f"{LINES} JOIN retail_orders USING (order_id)"
_LINES_WITH_CUSTOMER = f"{_LINES_WITH_ORDER} JOIN retail_customers USING (customer_id)"

REVENUE_BY_CATEGORY = f"""
SELECT category, sum(revenue) AS total_revenue FROM {_LINES_WITH_PRODUCT} GROUP BY category
"""

TOP_BRANDS_BY_REVENUE = f"""
SELECT brand, sum(quantity)::BIGINT AS units_sold, sum(revenue) AS total_revenue
FROM {_LINES_WITH_PRODUCT} GROUP BY brand
ORDER BY round(sum(revenue), 6) DESC NULLS LAST, brand NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_BY_REVENUE = f"""
SELECT product_id, product_name, sum(revenue) AS total_revenue,
       row_number() OVER (ORDER BY round(sum(revenue), 6) DESC NULLS LAST, product_id)::INT AS revenue_rank
FROM {_LINES_WITH_PRODUCT} GROUP BY product_id, product_name ORDER BY revenue_rank LIMIT 10
"""

ORGANIC_REVENUE_SHARE = f"""
SELECT *, 100 * organic_revenue / nullif(total_revenue, 0) AS organic_pct
FROM (
    SELECT coalesce(sum(revenue) FILTER (is_organic), 0) AS organic_revenue, sum(revenue) AS total_revenue
    FROM {_LINES_WITH_PRODUCT}
)
"""

ORDER_COUNT = "SELECT count(*) AS order_count FROM retail_orders"

MONTHLY_REVENUE = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, sum(revenue) AS monthly_revenue
FROM {_LINES_WITH_ORDER} GROUP BY ALL
"""

MONTHLY_REVENUE_FOR_YEAR = (
    f"SELECT * FROM ({MONTHLY_REVENUE}) WHERE year(order_month) = 2024"
)

REVENUE_BY_CHANNEL = f"""
SELECT channel, count(DISTINCT order_id) AS total_orders, sum(revenue) AS total_revenue
FROM {_LINES_WITH_ORDER} GROUP BY channel
"""

TOP_CUSTOMERS_BY_SPEND = f"""
SELECT customer_id, first_name, last_name, loyalty_tier, sum(revenue) AS lifetime_spend
FROM {_LINES_WITH_CUSTOMER} GROUP BY customer_id, first_name, last_name, loyalty_tier
ORDER BY round(sum(revenue), 6) DESC NULLS LAST, customer_id LIMIT 10
"""

ORDER_VALUE_BY_TIER = f"""
SELECT loyalty_tier, count(DISTINCT order_id) AS order_count, sum(revenue) / count(DISTINCT order_id) AS avg_order_value
FROM {_LINES_WITH_CUSTOMER} GROUP BY loyalty_tier
"""

SPENDING_BY_TIER = f"""
SELECT loyalty_tier, count(DISTINCT customer_id) AS customer_count, sum(revenue) AS total_revenue,
       sum(revenue) / count(DISTINCT customer_id) AS revenue_per_customer
FROM {_LINES_WITH_CUSTOMER} GROUP BY loyalty_tier
"""

BASKET_SIZE_BY_CHANNEL_AND_TIER = f"""
SELECT channel, loyalty_tier, count(*) AS order_count, avg(units) AS avg_units, avg(line_count) AS avg_lines
FROM (
    SELECT order_id, channel, loyalty_tier, sum(coalesce(quantity, 0)) AS units, count(*) AS line_count
    FROM {_LINES_WITH_CUSTOMER} GROUP BY ALL
) GROUP BY channel, loyalty_tier
"""

TOP_STORE_BY_ORDER_VALUE = f"""
SELECT * FROM (
    SELECT store_id, store_name, count(DISTINCT order_id) AS order_count,
           sum(revenue) / count(DISTINCT order_id) AS avg_order_value
    FROM {_LINES_WITH_ORDER} JOIN stores USING (store_id) WHERE channel = 'in-store' GROUP BY store_id, store_name
) ORDER BY round(avg_order_value, 6) DESC NULLS LAST, store_id LIMIT 1
"""

REVENUE_BY_STATE = f"""
SELECT 'customer' AS basis, state, sum(revenue) AS total_revenue FROM {_LINES_WITH_CUSTOMER} GROUP BY state
UNION ALL
SELECT 'store', state, sum(revenue)
FROM {_LINES_WITH_ORDER} JOIN stores USING (store_id) WHERE channel = 'in-store' GROUP BY state
"""

CATEGORY_POPULARITY_BY_CHANNEL = f"""
SELECT channel, category, sum(quantity)::BIGINT AS units, sum(revenue) AS total_revenue,
       row_number() OVER (
           PARTITION BY channel ORDER BY sum(quantity) DESC NULLS LAST, category NULLS LAST
       )::INT AS popularity_rank
FROM {_LINES_WITH_ORDER} JOIN products USING (product_id) GROUP BY channel, category
"""

EXACT_DISTINCT_BUYERS = f"""
SELECT category, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders
FROM {_LINES_WITH_ORDER} JOIN products USING (product_id) WHERE order_date IS NOT NULL GROUP BY ALL
"""

ORDER_TOTAL_RECONCILIATION = f"""
WITH compared AS (
    SELECT order_id, count(order_item_id) AS line_count, sum(revenue) AS line_revenue, total_amount,
           round(total_amount - sum(revenue), 4) AS difference
    FROM {LINES} FULL JOIN retail_orders USING (order_id) GROUP BY order_id, total_amount
)
SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM retail_orders) THEN 'no_order'
               WHEN line_count = 0 THEN 'no_lines'
               WHEN difference IS NULL THEN 'unknown'
               WHEN abs(difference) > 0.01 THEN 'differs' END AS finding
FROM compared WHERE finding IS NOT NULL
"""
