-- Expected rows of grain_check, over the tables that the build has written.
SELECT 'items_by_order' AS table_name, count(*) AS n_rows, count(DISTINCT order_id) AS n_distinct_keys, count(*) - count(DISTINCT order_id) AS n_duplicate_keys FROM items_by_order
UNION ALL SELECT 'payments_by_order', count(*), count(DISTINCT order_id), count(*) - count(DISTINCT order_id) FROM payments_by_order
UNION ALL SELECT 'reviews_by_order', count(*), count(DISTINCT order_id), count(*) - count(DISTINCT order_id) FROM reviews_by_order
UNION ALL SELECT 'stg_geolocation', count(*), count(DISTINCT zip_prefix), count(*) - count(DISTINCT zip_prefix) FROM stg_geolocation
UNION ALL SELECT 'fct_orders', count(*), count(DISTINCT order_id), count(*) - count(DISTINCT order_id) FROM fct_orders
