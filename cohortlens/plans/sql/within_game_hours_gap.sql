SELECT app_id, n_pos, n_neg, median_pos, median_neg, median_pos - median_neg AS gap
FROM (SELECT app_id,
             count(played_after_hrs) FILTER (WHERE voted_up) AS n_pos,
             count(played_after_hrs) FILTER (WHERE NOT voted_up) AS n_neg,
             CAST(median(played_after_hrs) FILTER (WHERE voted_up) AS DOUBLE) AS median_pos,
             CAST(median(played_after_hrs) FILTER (WHERE NOT voted_up) AS DOUBLE) AS median_neg
      FROM features GROUP BY app_id)
WHERE n_pos >= 30 AND n_neg >= 30
