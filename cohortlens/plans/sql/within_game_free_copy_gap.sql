SELECT app_id, n_true, n_false, rate_true, rate_false, rate_false - rate_true AS gap
FROM (SELECT app_id,
             count(voted_up) FILTER (WHERE received_for_free) AS n_true,
             count(voted_up) FILTER (WHERE NOT received_for_free) AS n_false,
             100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE received_for_free) AS rate_true,
             100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE NOT received_for_free) AS rate_false
      FROM clean_reviews GROUP BY app_id)
WHERE n_true >= 30 AND n_false >= 30
