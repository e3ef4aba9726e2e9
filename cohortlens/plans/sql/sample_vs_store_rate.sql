WITH per AS (SELECT app_id, count(*) AS sample_n, 100.0 * avg(CAST(voted_up AS INTEGER)) AS sample_rate FROM clean_reviews GROUP BY app_id)
SELECT per.app_id, sample_n, sample_rate, m.total_reviews AS store_total, 100.0 * m.total_positive / nullif(m.total_positive + m.total_negative, 0) AS store_rate,
       sample_rate - (100.0 * m.total_positive / nullif(m.total_positive + m.total_negative, 0)) AS diff, sample_n / nullif(m.total_reviews, 0) AS coverage
FROM per JOIN clean_metadata m USING (app_id)
