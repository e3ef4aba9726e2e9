WITH per AS (
  SELECT app_id, count(*) AS n_reviews, 100.0 * avg(CAST(voted_up AS INTEGER)) AS rate,
         CAST(median(review_len) AS DOUBLE) AS median_len,
         CAST(median(played_after_hrs) AS DOUBLE) AS median_after_hrs
  FROM features GROUP BY app_id),
gap AS (SELECT app_id, n_true, n_false, rate_true, rate_false, rate_false - rate_true AS gap
FROM (SELECT app_id,
             count(voted_up) FILTER (WHERE playtime_at_review < 120) AS n_true,
             count(voted_up) FILTER (WHERE playtime_at_review >= 120) AS n_false,
             100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE playtime_at_review < 120) AS rate_true,
             100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE playtime_at_review >= 120) AS rate_false
      FROM clean_reviews GROUP BY app_id)
WHERE n_true >= 30 AND n_false >= 30)
SELECT per.app_id, m.name, per.n_reviews, per.rate, per.median_len, per.median_after_hrs,
       gap.gap AS under2h_gap, m.total_reviews AS store_total_reviews, 100.0 * m.total_positive / nullif(m.total_positive + m.total_negative, 0) AS store_rate
FROM per LEFT JOIN gap USING (app_id) LEFT JOIN clean_metadata m USING (app_id)
