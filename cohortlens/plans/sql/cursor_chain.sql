WITH RECURSIVE nodes AS (
  SELECT app_id, request_cursor, arg_min(page_no, page_no) AS page_no,
         arg_min(cursor, page_no) AS cursor,
         arg_min(coalesce(len(reviews), 0), page_no) AS n_reviews
  FROM review_pages WHERE request_cursor IS NOT NULL GROUP BY app_id, request_cursor),
walk AS (
  SELECT app_id, 0 AS step, request_cursor, page_no, n_reviews, cursor, [request_cursor] AS seen
  FROM nodes WHERE request_cursor = '*'
  UNION ALL
  SELECT n.app_id, w.step + 1, n.request_cursor, n.page_no, n.n_reviews, n.cursor,
         list_append(w.seen, n.request_cursor)
  FROM walk w JOIN nodes n ON n.app_id = w.app_id AND n.request_cursor = w.cursor
  WHERE NOT list_contains(w.seen, n.request_cursor)),
last AS (SELECT app_id, max(step) AS last_step FROM walk GROUP BY app_id)
SELECT w.app_id, CAST(w.step AS INTEGER) AS step, w.page_no, w.request_cursor,
       CAST(w.n_reviews AS INTEGER) AS n_reviews,
       (w.step = l.last_step AND EXISTS (SELECT 1 FROM nodes n WHERE n.app_id = w.app_id
                                        AND n.request_cursor = w.cursor)) AS loop_closed
FROM walk w JOIN last l USING (app_id)
