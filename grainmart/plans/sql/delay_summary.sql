-- Expected rows of delay_summary, over the tables that the build has written.
SELECT count(*) AS n_measurable, count(*) FILTER (WHERE is_late) AS n_late,
  round(100.0 * (count(*) FILTER (WHERE is_late))::DOUBLE / nullif(count(*), 0), 2) AS late_rate_pct,
  median(delay_days)::DOUBLE AS median_delay_days, quantile_cont(delay_days, 0.9) AS p90_delay_days,
  quantile_cont(delay_days, 0.99) AS p99_delay_days, max(delay_days) AS max_delay_days,
  median(delivery_days)::DOUBLE AS median_delivery_days
FROM measured
