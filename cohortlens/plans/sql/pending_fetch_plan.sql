SELECT g.app_id, g.name, m.status AS prior_status,
       CASE WHEN m.status = 'in_progress' THEN coalesce(m.last_cursor, '*') ELSE '*' END AS start_cursor,
       NOT coalesce(m.status = 'in_progress', false) AS needs_guard,
       CASE WHEN m.status = 'in_progress' THEN coalesce(m.reviews_written, 0) ELSE 0 END AS written_before
FROM game_list g LEFT JOIN fetch_manifest m USING (app_id)
WHERE m.status IS NULL OR m.status <> 'done'
