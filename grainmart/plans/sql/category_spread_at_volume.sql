-- Expected rows of category_spread_at_volume, over the tables that the build has written.
SELECT count(*) AS n_categories, min(rate_gap_pp) AS min_gap_pp, max(rate_gap_pp) AS max_gap_pp,
  min(late_rate_pct) AS min_late_rate_pct, max(late_rate_pct) AS max_late_rate_pct
FROM (SELECT category, n_orders, n_late_orders, late_rate_pct, round(benchmark, 2) AS benchmark_late_rate_pct,
  round(late_rate_pct - benchmark, 2) AS rate_gap_pp, round(n_late_orders - n_orders * benchmark / 100.0, 0) AS excess_late_orders,
  median_delay_days, p90_delay_days, items_value, items_value_late_orders,
  round(100.0 * items_value_late_orders::DOUBLE / nullif(items_value, 0)::DOUBLE, 2) AS pct_items_value_in_late_orders,
  interstate_pct
FROM (SELECT category, count(DISTINCT order_id) AS n_orders,
  count(DISTINCT order_id) FILTER (WHERE is_late) AS n_late_orders,
  round(100.0 * (count(DISTINCT order_id) FILTER (WHERE is_late))::DOUBLE / count(DISTINCT order_id), 2) AS late_rate_pct,
  median(delay_days)::DOUBLE AS median_delay_days, round(quantile_cont(delay_days, 0.9), 1) AS p90_delay_days,
  median(delivery_days)::DOUBLE AS median_delivery_days, sum(item_price) AS items_value,
  sum(item_price) FILTER (WHERE is_late) AS items_value_late_orders,
  round(sum(item_price)::DOUBLE / count(item_price), 2) AS avg_item_price,
  round(100.0 * (count(*) FILTER (WHERE is_interstate))::DOUBLE / count(*), 1) AS interstate_pct
FROM measured_lines GROUP BY category HAVING count(DISTINCT order_id) >= 100) c, benchmark) WHERE n_orders >= 1000
