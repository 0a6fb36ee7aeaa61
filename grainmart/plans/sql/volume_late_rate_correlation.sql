-- Expected rows of volume_late_rate_correlation, over the tables that the build has written.
SELECT count(*) AS n_months, CASE WHEN count(*) >= 2 THEN corr(volume, rate) END AS r
FROM (SELECT count(*)::DOUBLE AS volume, 100.0 * (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS rate FROM measured GROUP BY purchase_month)
