SELECT status, count(*) AS n_games FROM fetch_manifest GROUP BY status
