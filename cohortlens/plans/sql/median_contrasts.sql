SELECT metric, median_pos, median_neg,
       CASE WHEN median_pos <> 0 THEN median_neg / median_pos END AS ratio, n_pos, n_neg
FROM (
  SELECT m.metric,
         CAST(median(m.x) FILTER (WHERE voted_up) AS DOUBLE) AS median_pos,
         CAST(median(m.x) FILTER (WHERE NOT voted_up) AS DOUBLE) AS median_neg,
         count(m.x) FILTER (WHERE voted_up) AS n_pos,
         count(m.x) FILTER (WHERE NOT voted_up) AS n_neg
  FROM features,
       LATERAL (VALUES ('review_len', CAST(review_len AS DOUBLE)),
                       ('played_after_hrs', played_after_hrs)) AS m(metric, x)
  GROUP BY m.metric)
