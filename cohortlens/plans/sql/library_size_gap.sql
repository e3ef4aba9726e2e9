SELECT app_id, n_small, n_big, rate_small, rate_big, rate_small - rate_big AS gap
FROM (SELECT app_id,
             count(*) FILTER (WHERE num_games_owned >= 1 AND num_games_owned < 50) AS n_small,
             count(*) FILTER (WHERE num_games_owned >= 200) AS n_big,
             100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE num_games_owned >= 1 AND num_games_owned < 50) AS rate_small,
             100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE num_games_owned >= 200) AS rate_big
      FROM clean_reviews GROUP BY app_id)
WHERE n_small >= 30 AND n_big >= 30 AND rate_small IS NOT NULL AND rate_big IS NOT NULL
