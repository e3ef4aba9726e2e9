SELECT bucket_idx, bucket, count(*) AS n, 100.0 * avg(CAST(voted_up AS INTEGER)) AS rate
FROM (
  SELECT voted_up,
    CASE WHEN num_games_owned >= 1 AND num_games_owned < 10 THEN 0
         WHEN num_games_owned >= 10 AND num_games_owned < 50 THEN 1
         WHEN num_games_owned >= 50 AND num_games_owned < 200 THEN 2
         WHEN num_games_owned >= 200 THEN 3 END AS bucket_idx,
    ['1-9', '10-49', '50-199', '200+'][bucket_idx + 1] AS bucket
  FROM clean_reviews
) WHERE bucket_idx IS NOT NULL
GROUP BY bucket_idx, bucket
