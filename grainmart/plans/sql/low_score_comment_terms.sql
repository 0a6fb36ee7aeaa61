-- Expected rows of low_score_comment_terms, over the tables that the build has written.
WITH used AS (
  SELECT DISTINCT o.order_id, o.review_score <= 2 AS low, unnest(regexp_extract_all(lower(r.review_comment_message), '\p{L}+')) AS term
  FROM stg_order_reviews r JOIN measured o USING (order_id) WHERE o.has_review AND NOT o.is_late),
totals AS (SELECT count(DISTINCT order_id) FILTER (WHERE low) AS low, count(DISTINCT order_id) FILTER (WHERE NOT low) AS other FROM used)
SELECT term, count(*) FILTER (WHERE used.low) AS n_low_orders, count(*) FILTER (WHERE NOT used.low) AS n_other_orders,
  100.0::DOUBLE * count(*) FILTER (WHERE used.low) / nullif(any_value(totals.low), 0) AS pct_of_low,
  100.0::DOUBLE * count(*) FILTER (WHERE NOT used.low) / nullif(any_value(totals.other), 0) AS pct_of_other
FROM used, totals GROUP BY term
