SELECT bucket_idx, bucket, count(*) AS n, 100.0 * avg(CAST(voted_up AS INTEGER)) AS rate
FROM (
  SELECT voted_up,
    CASE WHEN playtime_at_review >= 0 AND playtime_at_review < 30 THEN 0
         WHEN playtime_at_review >= 30 AND playtime_at_review < 60 THEN 1
         WHEN playtime_at_review >= 60 AND playtime_at_review < 120 THEN 2
         WHEN playtime_at_review >= 120 AND playtime_at_review < 600 THEN 3
         WHEN playtime_at_review >= 600 AND playtime_at_review < 3000 THEN 4
         WHEN playtime_at_review >= 3000 THEN 5 END AS bucket_idx,
    ['<30m', '30-60m', '1-2h', '2-10h', '10-50h', '50h+'][bucket_idx + 1] AS bucket
  FROM clean_reviews
) WHERE bucket_idx IS NOT NULL
GROUP BY bucket_idx, bucket
