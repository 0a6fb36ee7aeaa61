-- Expected rows of spike_months_comparison, over the tables that the build has written.
SELECT spike_orders, spike_late, other_orders, other_late,
  round(100.0 * spike_late::DOUBLE / nullif(spike_orders, 0), 2) AS spike_late_rate_pct,
  round(100.0 * other_late::DOUBLE / nullif(other_orders, 0), 2) AS other_late_rate_pct,
  round(100.0 * spike_late::DOUBLE / nullif(spike_late + other_late, 0), 1) AS spike_share_of_late_pct
FROM (SELECT count(*) FILTER (WHERE coalesce(purchase_month IN (DATE '2017-11-01', DATE '2018-02-01', DATE '2018-03-01'), false)) AS spike_orders,
        count(*) FILTER (WHERE coalesce(purchase_month IN (DATE '2017-11-01', DATE '2018-02-01', DATE '2018-03-01'), false) AND is_late) AS spike_late,
        count(*) FILTER (WHERE NOT coalesce(purchase_month IN (DATE '2017-11-01', DATE '2018-02-01', DATE '2018-03-01'), false)) AS other_orders,
        count(*) FILTER (WHERE NOT coalesce(purchase_month IN (DATE '2017-11-01', DATE '2018-02-01', DATE '2018-03-01'), false) AND is_late) AS other_late FROM measured)
