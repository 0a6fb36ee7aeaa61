-- Expected rows of state_speed_bands, over the tables that the build has written.
SELECT CASE WHEN late_rate_pct >= 12 THEN 'states at or above 12%' ELSE 'states below 12%' END AS band,
  count(*) AS n_states, CAST(sum(n_orders) AS BIGINT) AS n_orders, round(avg(median_handover_days), 2) AS avg_median_handover_days,
  round(avg(median_delivery_days), 2) AS avg_median_delivery_days, round(avg(median_promised_days), 2) AS avg_median_promised_days
FROM (SELECT customer_state, n_orders, n_late_orders, late_rate_pct,
  round(late_rate_pct - benchmark, 2) AS rate_gap_pp, round(n_late_orders - n_orders * benchmark / 100.0, 0) AS excess_late_orders,
  median_delivery_days, median_promised_days, median_handover_days, mean_review_score, n_reviewed_orders, items_value
FROM (SELECT customer_state, count(*) AS n_orders, count(*) FILTER (WHERE is_late) AS n_late_orders,
  round(100.0 * (count(*) FILTER (WHERE is_late))::DOUBLE / count(*), 2) AS late_rate_pct,
  median(delay_days)::DOUBLE AS median_delay_days, round(quantile_cont(delay_days, 0.9), 1) AS p90_delay_days,
  median(delivery_days)::DOUBLE AS median_delivery_days, median(promised_days)::DOUBLE AS median_promised_days,
  median(handover_days)::DOUBLE AS median_handover_days, sum(items_value) AS items_value,
  round(avg(review_score::DOUBLE), 3) AS mean_review_score, count(*) FILTER (WHERE has_review) AS n_reviewed_orders
FROM measured GROUP BY customer_state) s, benchmark) GROUP BY 1
