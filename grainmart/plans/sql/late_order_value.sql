-- Expected rows of late_order_value, over the tables that the build has written.
SELECT items_value_late, items_value_all,
  round(100.0 * items_value_late::DOUBLE / nullif(items_value_all, 0)::DOUBLE, 2) AS pct_value_late
FROM (SELECT sum(items_value) FILTER (WHERE is_late) AS items_value_late, sum(items_value) AS items_value_all FROM measured)
