WITH d AS (SELECT app_id, day, n, rate, rate < 60 AS dip
FROM (SELECT app_id, CAST(timestamp_created AS DATE) AS day, count(*) AS n, 100.0 * avg(CAST(voted_up AS INTEGER)) AS rate
      FROM clean_reviews WHERE timestamp_created IS NOT NULL GROUP BY 1, 2)
WHERE n >= 10)
SELECT app_id, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
       CAST(date_diff('day', min(day), max(day)) AS INTEGER) AS span_days,
       count(*) FILTER (WHERE dip) AS n_dip_days,
       arg_min(day, (rate, day)) FILTER (WHERE rate IS NOT NULL) AS lowest_day,
       min(rate) AS lowest_rate
FROM d GROUP BY app_id
