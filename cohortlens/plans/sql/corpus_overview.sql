SELECT count(*) AS n_reviews, count(DISTINCT app_id) AS n_games,
       count(DISTINCT language) AS n_languages, 100.0 * avg(CAST(voted_up AS INTEGER)) AS recommend_rate
FROM clean_reviews
