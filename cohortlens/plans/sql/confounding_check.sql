WITH r AS (SELECT app_id, voted_up, coalesce(written_during_early_access, false) AS ea FROM clean_reviews),
pooled AS (
  SELECT 100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE ea) AS pooled_rate_ea,
         100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE NOT ea) AS pooled_rate_other
  FROM r),
g AS (
  SELECT app_id, 100.0 * (avg(CAST(voted_up AS INTEGER)) FILTER (WHERE NOT ea)
                          - avg(CAST(voted_up AS INTEGER)) FILTER (WHERE ea)) AS gap
  FROM r GROUP BY app_id
  HAVING count(voted_up) FILTER (WHERE ea) >= 30 AND count(voted_up) FILTER (WHERE NOT ea) >= 30),
s AS (SELECT count(*) AS n_groups, count(*) FILTER (WHERE gap > 0) AS n_positive,
             CAST(median(gap) AS DOUBLE) AS median_gap FROM g)
SELECT pooled_rate_ea, pooled_rate_other, pooled_rate_other - pooled_rate_ea AS pooled_gap,
       n_groups, n_positive, median_gap
FROM pooled, s
