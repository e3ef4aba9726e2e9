SELECT mask, n_true, n_false, rate_true, rate_false, rate_false - rate_true AS gap
FROM (
  SELECT m.mask,
         count(*) FILTER (WHERE m.v) AS n_true,
         count(*) FILTER (WHERE NOT m.v) AS n_false,
         100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE m.v) AS rate_true,
         100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE NOT m.v) AS rate_false
  FROM clean_reviews,
       LATERAL (VALUES ('under_2h', playtime_at_review < 120),
                       ('early_access', coalesce(written_during_early_access, false)),
                       ('free_copy', received_for_free)) AS m(mask, v)
  GROUP BY m.mask)
