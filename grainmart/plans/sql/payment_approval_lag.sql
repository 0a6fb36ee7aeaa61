-- Expected rows of payment_approval_lag, over the tables that the build has written.
SELECT dominant_payment_type, count(*) AS n_orders, count(approved_at) AS n_approved,
  count(*) FILTER (WHERE approved_at < purchased_at) AS n_approved_before_purchase,
  median(epoch(approved_at - purchased_at) / 3600) AS median_lag_hours,
  quantile_cont(epoch(approved_at - purchased_at) / 3600, 0.9) AS p90_lag_hours
FROM fct_orders WHERE is_sale_eligible AND in_analysis_window GROUP BY dominant_payment_type
