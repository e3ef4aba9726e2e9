WITH g AS (SELECT app_id, n_true, n_false, rate_true, rate_false, rate_false - rate_true AS gap
FROM (SELECT app_id,
             count(voted_up) FILTER (WHERE playtime_at_review < 120) AS n_true,
             count(voted_up) FILTER (WHERE playtime_at_review >= 120) AS n_false,
             100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE playtime_at_review < 120) AS rate_true,
             100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE playtime_at_review >= 120) AS rate_false
      FROM clean_reviews GROUP BY app_id)
WHERE n_true >= 30 AND n_false >= 30)
SELECT app_id, gap, CAST(row_number() OVER (ORDER BY gap, app_id) AS INTEGER) AS rank, gap > 0 AS consistent
FROM g
