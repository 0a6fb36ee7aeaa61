-- Expected rows of censored_cohorts, over the tables that the build has written.
SELECT cohort_month, n_new_customers, n_repeated_within_90d, repeat_rate_90d_pct FROM (SELECT cohort_month, n AS n_new_customers, k AS n_repeated_within_90d, round(100.0 * k::DOUBLE / n, 2) AS repeat_rate_90d_pct,
  round(lo, 2) AS ci_lower_pct, round(hi, 2) AS ci_upper_pct,
  (cohort_month + INTERVAL 1 MONTH + INTERVAL 90 DAY <= last_purchase) AS is_complete
FROM (SELECT *, greatest(0.0, 100.0 * (centre - half)) AS lo, least(100.0, 100.0 * (centre + half)) AS hi
   FROM (SELECT *, (p + 3.841458820816 / (2.0 * n)) / (1.0 + 3.841458820816 / n) AS centre,
                1.959964 / (1.0 + 3.841458820816 / n) * sqrt(p * (1.0 - p) / n + 3.841458820816 / (4.0 * n * n)) AS half
         FROM (SELECT *, k::DOUBLE / n AS p FROM (SELECT date_trunc('month', first_purchase)::DATE AS cohort_month, count(*) AS n, count(*) FILTER (WHERE repeated) AS k
   FROM (SELECT f.customer_unique_id, f.first_purchase,
           bool_or(e.purchased_at > f.first_purchase AND e.purchased_at <= f.first_purchase + INTERVAL 90 DAY) AS repeated
         FROM (SELECT customer_unique_id, min(purchased_at) AS first_purchase FROM fct_orders WHERE is_sale_eligible GROUP BY 1) f
         JOIN (SELECT customer_unique_id, purchased_at FROM fct_orders WHERE is_sale_eligible) e
           ON e.customer_unique_id IS NOT DISTINCT FROM f.customer_unique_id
         GROUP BY 1, 2)
   GROUP BY 1)))), (SELECT max(purchased_at) AS last_purchase FROM fct_orders WHERE is_sale_eligible)) WHERE NOT is_complete
