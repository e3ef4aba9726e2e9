SELECT app_id, n_ea, n_other
FROM (SELECT app_id, count(*) FILTER (WHERE written_during_early_access) AS n_ea,
             count(*) FILTER (WHERE NOT written_during_early_access) AS n_other
      FROM clean_reviews GROUP BY app_id)
WHERE n_ea >= 30 AND n_other >= 30
