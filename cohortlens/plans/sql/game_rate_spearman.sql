WITH per AS (
  SELECT app_id, avg(CAST(voted_up AS INTEGER)) AS rate FROM clean_reviews
  GROUP BY app_id HAVING count(voted_up) > 0),
g AS (SELECT per.app_id, per.rate, m.is_free, m.price_final_usd, m.metacritic_score
      FROM per JOIN clean_metadata m USING (app_id)),
pairs AS (
  SELECT 'price' AS attribute, rate, price_final_usd AS x FROM g
  WHERE is_free = false AND price_final_usd IS NOT NULL
  UNION ALL
  SELECT 'metacritic', rate, CAST(metacritic_score AS DOUBLE) FROM g WHERE metacritic_score IS NOT NULL),
ranked AS (
  SELECT attribute,
         (rank() OVER (PARTITION BY attribute ORDER BY rate)
          + count(*) OVER (PARTITION BY attribute, rate) - 1 + rank() OVER (PARTITION BY attribute ORDER BY rate)) / 2.0 AS rr,
         (rank() OVER (PARTITION BY attribute ORDER BY x)
          + count(*) OVER (PARTITION BY attribute, x) - 1 + rank() OVER (PARTITION BY attribute ORDER BY x)) / 2.0 AS rx
  FROM pairs)
SELECT a.attribute, count(r.rr) AS n_games,
       CASE WHEN count(r.rr) >= 2 AND stddev_pop(r.rr) > 0 AND stddev_pop(r.rx) > 0
            THEN covar_pop(r.rr, r.rx) / (stddev_pop(r.rr) * stddev_pop(r.rx)) END AS rho
FROM (VALUES ('price'), ('metacritic')) a(attribute) LEFT JOIN ranked r USING (attribute)
GROUP BY a.attribute
