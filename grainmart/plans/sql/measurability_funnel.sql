-- Expected rows of measurability_funnel, over the tables that the build has written.
SELECT count(*) AS all_orders, count(*) FILTER (WHERE is_sale_eligible) AS sale_eligible,
  count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
  count(*) FILTER (WHERE has_delivery_measurement) AS measurable,
  count(*) FILTER (WHERE order_status = 'delivered' AND NOT has_delivery_measurement) AS delivered_but_unmeasurable
FROM fct_orders
