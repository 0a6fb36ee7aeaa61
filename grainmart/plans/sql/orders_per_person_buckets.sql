-- Expected rows of orders_per_person_buckets, over the tables that the build has written.
SELECT CASE WHEN orders_per_customer <= 3 THEN CAST(orders_per_customer AS VARCHAR) ELSE '4+' END AS bucket,
  CAST(sum(n_customers) AS BIGINT) AS n_customers, sum(pct_of_customers) AS pct_of_customers, sum(pct_of_orders) AS pct_of_orders,
  sum(pct_of_items_value) AS pct_of_items_value
FROM (SELECT n AS orders_per_customer, count(*) AS n_customers,
  round(100.0 * count(*)::DOUBLE / sum(count(*)) OVER (), 3) AS pct_of_customers,
  CAST(sum(n) AS BIGINT) AS n_orders, round(100.0 * sum(n)::DOUBLE / sum(sum(n)) OVER (), 2) AS pct_of_orders,
  CAST(sum(lifetime) AS DECIMAL(22,2)) AS items_value,
  round(100.0 * sum(lifetime)::DOUBLE / (sum(sum(lifetime)) OVER ())::DOUBLE, 2) AS pct_of_items_value,
  round(avg(lifetime::DOUBLE), 2) AS avg_lifetime_items_value
FROM (SELECT customer_unique_id, count(*) AS n, sum(items_value) AS lifetime FROM fct_orders WHERE is_sale_eligible GROUP BY customer_unique_id)
GROUP BY n) GROUP BY 1
