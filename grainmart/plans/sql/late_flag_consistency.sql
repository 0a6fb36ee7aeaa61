-- Expected rows of late_flag_consistency, over the tables that the build has written.
SELECT count(*) AS n_measurable,
  count(*) FILTER (WHERE (is_late AND delay_days <= 0) OR (NOT is_late AND delay_days > 0) OR is_late IS NULL) AS n_contradictions
FROM fct_orders WHERE has_delivery_measurement
