-- Expected rows of person_lifetime_value, over the tables that the build has written.
SELECT customer_unique_id, count(*) AS n_orders, CAST(sum(items_value) AS DECIMAL(22,2)) AS lifetime_items_value,
  min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at
FROM fct_orders WHERE is_sale_eligible GROUP BY customer_unique_id
