-- Expected rows of order_money_balance, over the tables that the build has written.
SELECT CAST(sum(items_value) AS DECIMAL(22,2)) AS items_value, CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_value,
  CAST(sum(payments_value) AS DECIMAL(22,2)) AS payments_value,
  CAST(sum(payments_value) - (sum(items_value) + sum(freight_value)) AS DECIMAL(23,2)) AS payments_minus_items_freight
FROM fct_orders
