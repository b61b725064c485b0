"""The answers to the standing questions, written by hand for DuckDB. The tests compare the job with them."""

_REVENUE = "i.unit_price * i.quantity * (1 - i.discount_pct)"

BENCHMARK_ANSWERS = f"""
WITH march AS (
    SELECT concat_ws('|', coalesce(category, '(null)'), coalesce(loyalty_tier, '(null)'),
                     coalesce(payment_method, '(null)')) AS label, sum({_REVENUE}) AS revenue, sum(quantity) AS units
    FROM order_items i JOIN products USING (product_id) JOIN retail_orders USING (order_id)
        JOIN retail_customers USING (customer_id)
    WHERE channel = 'online' AND strftime(order_date, '%Y-%m') = '2024-03' GROUP BY 1
)
SELECT 1 AS request_id, true AS answered, '' AS group_value, 'revenue' AS measure, sum({_REVENUE}) AS measure_value
FROM order_items i JOIN products USING (product_id) WHERE category = 'Nails'
UNION ALL SELECT 2, true, label, 'revenue', revenue FROM march
UNION ALL SELECT 2, true, label, 'units', units FROM march
UNION ALL SELECT 3, true, '', 'percent',
    100 * sum(if(loyalty_tier = 'Gold', {_REVENUE}, 0)) / nullif(sum({_REVENUE}), 0)
FROM order_items i JOIN retail_orders USING (order_id) JOIN retail_customers USING (customer_id)
UNION ALL SELECT 4, true, store_id || '|' || product_id, 'stock', sum(quantity_on_hand)
FROM inventory JOIN products USING (product_id) JOIN stores USING (store_id)
WHERE is_organic AND needs_reorder AND store_type = 'Express' GROUP BY store_id, product_id
UNION ALL SELECT 5, true, year(order_date)::VARCHAR, 'average', avg(total_amount)
FROM retail_orders WHERE year(order_date) IN (2023, 2024) GROUP BY year(order_date)
UNION ALL SELECT 6, true, coalesce(state, '(null)'), 'average', avg(square_footage) FROM stores GROUP BY state
UNION ALL SELECT 7, false, NULL, NULL, NULL
"""

CONVERSATION_ANSWERS = f"""
WITH lines AS (
    SELECT order_date, channel, category, quantity, {_REVENUE} AS revenue
    FROM order_items i JOIN retail_orders USING (order_id) LEFT JOIN products USING (product_id)
), quarter AS (
    FROM lines WHERE year(order_date) = 2024 AND quarter(order_date) = 1
), december AS (
    FROM lines WHERE strftime(order_date, '%Y-%m') = '2024-12' AND category <> 'Nails'
), reorders AS (
    FROM inventory JOIN stores USING (store_id) LEFT JOIN products USING (product_id) WHERE needs_reorder
)
SELECT 1 AS conversation_id, 1 AS turn, true AS answered, '' AS group_value, 'revenue' AS measure,
    sum(revenue) AS measure_value FROM quarter
UNION ALL SELECT 1, 2, true, category, 'revenue', sum(revenue) FROM quarter WHERE category <> 'Nails' GROUP BY category
UNION ALL SELECT 1, 3, true, category, 'revenue', sum(revenue) FROM december GROUP BY category
UNION ALL SELECT 1, 4, true, channel, 'revenue', sum(revenue) FROM december
WHERE channel IN ('online', 'in-store') GROUP BY channel
UNION ALL SELECT 1, 5, true, channel, 'units', sum(quantity) FROM lines
WHERE channel IN ('online', 'in-store') AND category <> 'Nails' AND order_date BETWEEN '2023-02-01' AND '2023-04-30'
GROUP BY channel
UNION ALL SELECT 2, 1, true, store_id::VARCHAR, 'reorders', count(DISTINCT product_id) FROM reorders GROUP BY store_id
UNION ALL SELECT 2, 2, true, store_id::VARCHAR, 'reorders', count(DISTINCT product_id) FROM reorders
WHERE rating >= 4 GROUP BY store_id
UNION ALL SELECT 2, 3, true, product_id::VARCHAR, 'listed', 1 FROM products WHERE is_organic
UNION ALL SELECT 3, 1, false, NULL, NULL, NULL
"""
