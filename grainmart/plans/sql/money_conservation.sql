-- Expected rows of money_conservation, over the tables that the build has written.
SELECT 'items' AS measure, 'stg' AS layer, CAST(sum(item_price) AS DECIMAL(22,2)) AS total FROM stg_order_items
UNION ALL SELECT 'items', 'int', CAST(sum(items_value) AS DECIMAL(22,2)) FROM items_by_order
UNION ALL SELECT 'items', 'fct_orders', CAST(sum(items_value) AS DECIMAL(22,2)) FROM fct_orders
UNION ALL SELECT 'items', 'fct_order_items', CAST(sum(item_price) AS DECIMAL(22,2)) FROM fct_order_items
UNION ALL SELECT 'freight', 'stg', CAST(sum(freight_value) AS DECIMAL(22,2)) FROM stg_order_items
UNION ALL SELECT 'freight', 'int', CAST(sum(freight_value) AS DECIMAL(22,2)) FROM items_by_order
UNION ALL SELECT 'freight', 'fct_orders', CAST(sum(freight_value) AS DECIMAL(22,2)) FROM fct_orders
UNION ALL SELECT 'freight', 'fct_order_items', CAST(sum(freight_value) AS DECIMAL(22,2)) FROM fct_order_items
UNION ALL SELECT 'payments', 'stg', CAST(sum(payment_value) AS DECIMAL(22,2)) FROM stg_order_payments
UNION ALL SELECT 'payments', 'int', CAST(sum(payments_value) AS DECIMAL(22,2)) FROM payments_by_order
UNION ALL SELECT 'payments', 'fct_orders', CAST(sum(payments_value) AS DECIMAL(22,2)) FROM fct_orders
