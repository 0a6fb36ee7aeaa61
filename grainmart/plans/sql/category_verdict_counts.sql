-- Expected rows of category_verdict_counts, over the tables that the build has written.
SELECT verdict, count(*) AS n_categories, CAST(sum(n_orders) AS BIGINT) AS n_orders, CAST(sum(n_late_orders) AS BIGINT) AS n_late_orders
FROM (SELECT category, n AS n_orders, k AS n_late_orders, round(100.0 * k::DOUBLE / n, 2) AS late_rate_pct,
  round(lo, 2) AS ci_lower_pct, round(hi, 2) AS ci_upper_pct, round(hi - lo, 2) AS ci_width_pp,
  round(benchmark, 2) AS national_rate_pct,
  CASE WHEN lo > benchmark THEN 'worse than national' WHEN hi < benchmark THEN 'better than national'
       ELSE 'not distinguishable' END AS verdict
FROM (SELECT *, greatest(0.0, 100.0 * (centre - half)) AS lo, least(100.0, 100.0 * (centre + half)) AS hi
   FROM (SELECT *, (p + 3.841458820816 / (2.0 * n)) / (1.0 + 3.841458820816 / n) AS centre,
                1.959964 / (1.0 + 3.841458820816 / n) * sqrt(p * (1.0 - p) / n + 3.841458820816 / (4.0 * n * n)) AS half
         FROM (SELECT *, k::DOUBLE / n AS p FROM (SELECT category, count(DISTINCT order_id) AS n, count(DISTINCT order_id) FILTER (WHERE is_late) AS k FROM measured_lines GROUP BY category HAVING count(DISTINCT order_id) >= 100)))), benchmark) GROUP BY verdict
