SELECT language, count(*) AS n, 100.0 * avg(CAST(voted_up AS INTEGER)) AS rate FROM clean_reviews GROUP BY language
