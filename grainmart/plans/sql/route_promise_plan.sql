-- Expected rows of route_promise_plan, over the tables that the build has written.
WITH orders AS (
  SELECT DISTINCT l.seller_state, o.customer_state, o.order_id, o.is_late, o.promised_days, o.delivery_days
  FROM measured o JOIN fct_order_items l USING (order_id)),
nation AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_late) AS late FROM measured),
routes AS (
  SELECT seller_state, customer_state, count(*) AS n_orders, count(*) FILTER (WHERE is_late) AS n_late_orders,
    median(promised_days)::DOUBLE AS median_promised_days, list(delivery_days) AS took FROM orders GROUP BY ALL),
plans AS (
  SELECT r.*, d AS plan_days, len(list_filter(took, lambda x: x > d)) AS n_late_under_plan
  FROM routes r, range(0, 1000) days(d), nation WHERE len(list_filter(took, lambda x: x > d)) * nation.n <= nation.late * n_orders)
SELECT seller_state, customer_state, n_orders, n_late_orders, median_promised_days, min(plan_days) AS plan_days,
  max(n_late_under_plan) AS n_late_under_plan FROM plans GROUP BY ALL
