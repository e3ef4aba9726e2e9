SELECT d.app_id, d.day, d.n, d.rate, count(h.voted_up) AS baseline_n,
  100.0 * avg(h.voted_up::INT) AS baseline_rate, 100.0 * avg(h.voted_up::INT) - d.rate AS drop,
  coalesce(d.rate < 60 AND count(h.voted_up) >= 30 AND 100.0 * avg(h.voted_up::INT) >= 60, false) AS bomb
FROM (SELECT app_id, timestamp_created::DATE AS day, count(*) AS n, 100.0 * avg(voted_up::INT) AS rate
      FROM clean_reviews WHERE timestamp_created IS NOT NULL GROUP BY ALL HAVING count(*) >= 10) d
LEFT JOIN clean_reviews h ON h.app_id = d.app_id AND h.timestamp_created::DATE < d.day
GROUP BY d.app_id, d.day, d.n, d.rate
