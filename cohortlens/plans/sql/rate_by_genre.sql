WITH g AS (SELECT DISTINCT app_id, unnest(genres) AS genre FROM clean_metadata),
per AS (SELECT app_id, count(*) AS n, count(voted_up) AS v, count(*) FILTER (WHERE voted_up) AS u
        FROM clean_reviews GROUP BY app_id)
SELECT genre, count(*) AS n_games, sum(n) AS n_reviews, 100.0 * sum(u) / nullif(sum(v), 0) AS rate
FROM per JOIN g USING (app_id) GROUP BY genre
