SELECT n_total, n_usable, n_hidden, n_missing,
       CASE WHEN n_total > 0 THEN n_usable / n_total END AS usable_share,
       CASE WHEN n_total > 0 THEN n_hidden / n_total END AS hidden_share
FROM (
  SELECT count(*) AS n_total,
         count(*) FILTER (WHERE num_games_owned >= 1) AS n_usable,
         count(*) FILTER (WHERE num_games_owned = 0) AS n_hidden,
         count(*) FILTER (WHERE num_games_owned IS NULL OR num_games_owned < 0) AS n_missing
  FROM clean_reviews)
