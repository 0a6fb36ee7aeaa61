-- Expected rows of seller_scorecard, over the tables that the build has written.
WITH orders AS (
  SELECT l.seller_id, order_id, any_value(l.seller_state) AS seller_state, any_value(o.is_late) AS is_late, sum(l.item_price) AS items_value,
    any_value(o.handover_days) AS handover_days, any_value(CASE WHEN NOT o.is_multi_seller THEN o.review_score END) AS score
  FROM fct_order_items l JOIN measured o USING (order_id) GROUP BY ALL),
sellers AS (
  SELECT seller_id, any_value(seller_state) AS seller_state, count(*)::DOUBLE AS n, (count(*) FILTER (WHERE is_late))::DOUBLE AS late,
    CAST(sum(items_value) AS DECIMAL(22,2)) AS items_value, median(handover_days)::DOUBLE AS median_handover_days,
    count(score) AS n_scored_orders, round(avg(score::DOUBLE), 3) AS mean_review_score FROM orders GROUP BY seller_id),
intervals AS (
  SELECT *, late / n AS p, 1.959964 AS z, (late / n + z * z / (2 * n)) / (1 + z * z / n) AS centre,
    z / (1 + z * z / n) * sqrt(late / n * (1 - late / n) / n + z * z / (4 * n * n)) AS half FROM sellers)
SELECT seller_id, seller_state, n::BIGINT AS n_orders, late::BIGINT AS n_late_orders, round(100 * p, 2) AS late_rate_pct,
  round(greatest(0, 100 * (centre - half)), 2) AS ci_lower_pct, round(least(100, 100 * (centre + half)), 2) AS ci_upper_pct,
  items_value, median_handover_days, n_scored_orders, mean_review_score FROM intervals
