-- Expected rows of multi_seller_comparison, over the tables that the build has written.
SELECT CASE WHEN is_multi_seller THEN 'multi-seller' ELSE 'single-seller' END AS order_type, count(*) AS n_orders,
  count(*) FILTER (WHERE has_review) AS n_reviewed, round(avg(review_score::DOUBLE), 3) AS mean_review_score,
  round(100.0 * (count(*) FILTER (WHERE is_late))::DOUBLE / count(*), 2) AS late_rate_pct
FROM measured GROUP BY 1
