SELECT app_id, day, n, rate, rate < 60 AS dip
FROM (SELECT app_id, CAST(timestamp_created AS DATE) AS day, count(*) AS n, 100.0 * avg(CAST(voted_up AS INTEGER)) AS rate
      FROM clean_reviews WHERE timestamp_created IS NOT NULL GROUP BY 1, 2)
WHERE n >= 10
