-- Expected rows of final_leg_by_state, over the tables that the build has written.
WITH legs AS (
  SELECT o.customer_state, date_diff('day', o.delivered_carrier_at::DATE, o.delivered_customer_at::DATE) AS days,
    2 * 6371 * asin(sqrt(sin(radians(o.customer_lat - g.lat) / 2) ^ 2
      + cos(radians(g.lat)) * cos(radians(o.customer_lat)) * sin(radians(o.customer_lng - g.lng) / 2) ^ 2)) AS km
  FROM measured o LEFT JOIN (SELECT DISTINCT order_id, seller_id FROM fct_order_items) l USING (order_id)
  LEFT JOIN stg_sellers s USING (seller_id) LEFT JOIN stg_geolocation g ON g.zip_prefix = s.seller_zip_prefix
  WHERE NOT o.is_multi_seller)
SELECT customer_state, count(*) AS n_orders, count(km) AS n_located_orders, median(km) AS median_distance_km,
  median(days)::DOUBLE AS median_transit_days FROM legs GROUP BY customer_state
