"""DuckDB reference queries for the inventory reports, used to cross-check the Spark jobs."""

REORDER_LIST = """
SELECT store_id, product_id, store_name, store_type, product_name, category, quantity_on_hand, reorder_point
FROM inventory JOIN stores USING (store_id) JOIN products USING (product_id) WHERE needs_reorder
"""

STORES_BY_REORDER_COUNT = """
SELECT store_id, store_name, count(DISTINCT product_id) AS needs_reorder_count,
       row_number() OVER (ORDER BY count(DISTINCT product_id) DESC, store_id)::INT AS reorder_rank
FROM inventory JOIN stores USING (store_id) WHERE needs_reorder GROUP BY store_id, store_name
"""

REORDER_DAYS_OF_COVER = """
WITH flagged AS (
    SELECT store_id, product_id, min(quantity_on_hand) AS quantity_on_hand
    FROM inventory WHERE needs_reorder GROUP BY ALL
), sold AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS units
    FROM order_items JOIN retail_orders USING (order_id)
    WHERE channel = 'in-store' AND order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY ALL
)
SELECT store_id, product_id, quantity_on_hand, coalesce(units, 0) AS units_sold,
       CASE WHEN units > 0 THEN 90 * quantity_on_hand::DOUBLE / units END AS days_of_cover
FROM flagged LEFT JOIN sold USING (store_id, product_id)
"""

STORE_ASSORTMENT_COVERAGE = """
WITH carried AS (
    SELECT store_id, store_type, count(DISTINCT product_id) AS products_carried
    FROM stores LEFT JOIN (SELECT * FROM inventory SEMI JOIN products USING (product_id)) USING (store_id)
    GROUP BY store_id, store_type
), shares AS (
    SELECT *, products_carried / (SELECT nullif(count(*), 0) FROM products) AS catalog_share,
           CASE store_type WHEN 'Flagship' THEN 0.9 WHEN 'Standard' THEN 0.7 WHEN 'Express' THEN 0.4 END::DOUBLE
               AS target_share
    FROM carried
)
SELECT *, catalog_share < target_share AS below_target FROM shares
"""
