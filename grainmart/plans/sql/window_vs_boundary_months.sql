-- Expected rows of window_vs_boundary_months, over the tables that the build has written.
SELECT CASE WHEN in_analysis_window THEN 'inside 2017-01..2018-08' ELSE 'boundary months' END AS "window",
  count(*) AS n_orders, min(purchase_month) AS first_month, max(purchase_month) AS last_month
FROM fct_orders WHERE is_sale_eligible GROUP BY 1
