WITH s AS (
  SELECT app_id, arg_min(query_summary.total_reviews, page_no) AS summary_total_reviews
  FROM review_pages WHERE success = 1 GROUP BY app_id)
SELECT p.app_id, p.page_no, CAST(u.pos - 1 AS INTEGER) AS position,
       u.r.recommendationid AS recommendationid, u.r.voted_up AS voted_up,
       u.r.timestamp_created AS timestamp_created, u.r.review AS review,
       u.r.author.playtime_at_review AS playtime_at_review, s.summary_total_reviews
FROM review_pages p
JOIN LATERAL (SELECT unnest(p.reviews) AS r, generate_subscripts(p.reviews, 1) AS pos) u ON true
LEFT JOIN s USING (app_id)
WHERE p.success = 1
