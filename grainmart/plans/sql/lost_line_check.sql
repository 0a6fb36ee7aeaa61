-- Expected rows of lost_line_check, over the tables that the build has written.
SELECT 'order_items' AS source_table, (SELECT count(*) FROM stg_order_items) AS n_rows, count(*) AS n_lost,
  count(DISTINCT order_id) AS n_lost_orders, CAST(coalesce(sum(item_price), 0) AS DECIMAL(22,2)) AS lost_value
FROM stg_order_items i WHERE NOT EXISTS (
  FROM fct_order_items f WHERE f.order_id = i.order_id AND f.order_item_id IS NOT DISTINCT FROM i.order_item_id)
UNION ALL SELECT 'campaign_items', (SELECT count(*) FROM stg_campaign_items), count(*), count(DISTINCT order_id), coalesce(sum(item_price), 0)
FROM stg_campaign_items WHERE order_id NOT IN (SELECT order_id FROM fct_orders)
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM stg_order_payments), count(*), count(DISTINCT order_id), coalesce(sum(payment_value), 0)
FROM stg_order_payments WHERE order_id NOT IN (SELECT order_id FROM fct_orders)
