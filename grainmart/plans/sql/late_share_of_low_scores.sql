-- Expected rows of late_share_of_low_scores, over the tables that the build has written.
SELECT n_low, n_low_late, round(100.0 * n_low_late::DOUBLE / nullif(n_low, 0), 1) AS pct_low_on_late
FROM (SELECT count(*) FILTER (WHERE review_score <= 2) AS n_low, count(*) FILTER (WHERE review_score <= 2 AND is_late) AS n_low_late FROM measured)
