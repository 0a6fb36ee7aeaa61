-- Expected rows of top5_state_concentration, over the tables that the build has written.
SELECT top_orders, top_late, all_orders, all_late, round(100.0 * top_orders::DOUBLE / nullif(all_orders, 0), 1) AS pct_orders_top,
  round(100.0 * top_late::DOUBLE / nullif(all_late, 0), 1) AS pct_late_top
FROM (SELECT CAST(coalesce(sum(n_orders) FILTER (WHERE rk <= 5), 0) AS BIGINT) AS top_orders,
        CAST(coalesce(sum(n_late_orders) FILTER (WHERE rk <= 5), 0) AS BIGINT) AS top_late,
        CAST(coalesce(sum(n_orders), 0) AS BIGINT) AS all_orders, CAST(coalesce(sum(n_late_orders), 0) AS BIGINT) AS all_late
      FROM (SELECT *, row_number() OVER (ORDER BY excess_late_orders DESC, customer_state ASC NULLS LAST) AS rk
            FROM (SELECT customer_state, n_orders, n_late_orders, late_rate_pct,
  round(late_rate_pct - benchmark, 2) AS rate_gap_pp, round(n_late_orders - n_orders * benchmark / 100.0, 0) AS excess_late_orders,
  median_delivery_days, median_promised_days, median_handover_days, mean_review_score, n_reviewed_orders, items_value
FROM (SELECT customer_state, count(*) AS n_orders, count(*) FILTER (WHERE is_late) AS n_late_orders,
  round(100.0 * (count(*) FILTER (WHERE is_late))::DOUBLE / count(*), 2) AS late_rate_pct,
  median(delay_days)::DOUBLE AS median_delay_days, round(quantile_cont(delay_days, 0.9), 1) AS p90_delay_days,
  median(delivery_days)::DOUBLE AS median_delivery_days, median(promised_days)::DOUBLE AS median_promised_days,
  median(handover_days)::DOUBLE AS median_handover_days, sum(items_value) AS items_value,
  round(avg(review_score::DOUBLE), 3) AS mean_review_score, count(*) FILTER (WHERE has_review) AS n_reviewed_orders
FROM measured GROUP BY customer_state) s, benchmark)))
