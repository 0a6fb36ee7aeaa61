-- Expected rows of spike_months_lead_times, over the tables that the build has written.
SELECT CASE WHEN coalesce(purchase_month IN (DATE '2017-11-01', DATE '2018-02-01', DATE '2018-03-01'), false) THEN 'spike' ELSE 'rest' END AS period, count(*) AS n_orders,
  median(delivery_days)::DOUBLE AS median_delivery_days, median(handover_days)::DOUBLE AS median_handover_days,
  median(promised_days)::DOUBLE AS median_promised_days
FROM measured GROUP BY 1
