-- Expected rows of delay_by_category_exact_skew, over the tables that the build has written.
SELECT category, count(DISTINCT order_id) AS n_orders, count(DISTINCT order_id) FILTER (WHERE is_late) AS n_late_orders,
  round(100.0 * (count(DISTINCT order_id) FILTER (WHERE is_late))::DOUBLE / count(DISTINCT order_id), 2) AS late_rate_pct,
  median(delay_days)::DOUBLE AS median_delay_days, round(quantile_cont(delay_days, 0.9), 1) AS p90_delay_days,
  median(delivery_days)::DOUBLE AS median_delivery_days, sum(item_price) AS items_value,
  sum(item_price) FILTER (WHERE is_late) AS items_value_late_orders, round(sum(item_price)::DOUBLE / count(item_price), 2) AS avg_item_price,
  round(100.0 * (count(*) FILTER (WHERE is_interstate))::DOUBLE / count(*), 1) AS interstate_pct
FROM fct_campaign_items WHERE has_delivery_measurement AND in_analysis_window GROUP BY category HAVING count(DISTINCT order_id) >= 100
