WITH RECURSIVE nodes AS (
  SELECT app_id, request_cursor, arg_min(page_no, page_no) AS page_no,
         arg_min(success, page_no) AS success, arg_min(cursor, page_no) AS cursor,
         arg_min(coalesce(len(reviews), 0), page_no) AS n_reviews,
         arg_min(query_summary.total_reviews, page_no) AS summary_total
  FROM review_pages WHERE request_cursor IS NOT NULL GROUP BY app_id, request_cursor),
walk AS (
  SELECT app_id, 0 AS step, request_cursor, success, n_reviews, cursor, summary_total,
         CAST(0 AS BIGINT) AS before, [request_cursor] AS seen
  FROM nodes WHERE request_cursor = '*'
  UNION ALL
  SELECT n.app_id, w.step + 1, n.request_cursor, n.success, n.n_reviews, n.cursor, n.summary_total,
         w.before + w.n_reviews, list_append(w.seen, n.request_cursor)
  FROM walk w JOIN nodes n ON n.app_id = w.app_id AND n.request_cursor = w.cursor
  WHERE NOT list_contains(w.seen, n.request_cursor)),
last AS (SELECT app_id, max(step) AS last_step FROM walk GROUP BY app_id),
steps AS (
  SELECT w.*, w.step = l.last_step AND EXISTS (
           SELECT 1 FROM nodes n WHERE n.app_id = w.app_id AND n.request_cursor = w.cursor) AS loop_closed,
         w.step = l.last_step AS is_last
  FROM walk w JOIN last l USING (app_id)),
stops AS (
  SELECT app_id, step,
         CASE WHEN success <> 1 THEN 'failed'
              WHEN n_reviews = 0 THEN 'empty'
              WHEN n_reviews < 80 THEN 'short'
              WHEN cursor IS NULL THEN 'no_cursor'
              WHEN before + n_reviews >= 10000 THEN 'cap'
              WHEN loop_closed THEN 'repeated_cursor'
              WHEN is_last THEN 'end' END AS reason,
         CASE WHEN success <> 1 THEN step ELSE step + 1 END AS taken,
         CASE WHEN success <> 1 THEN before ELSE before + n_reviews END AS acc
  FROM steps),
first_stop AS (
  SELECT app_id, arg_min(reason, step) AS stop_reason, arg_min(taken, step) AS pages_taken,
         arg_min(acc, step) AS acc
  FROM stops WHERE reason IS NOT NULL GROUP BY app_id),
first_total AS (
  SELECT app_id, CASE WHEN success = 1 THEN summary_total END AS summary_total_reviews
  FROM walk WHERE step = 0)
SELECT f.app_id, CAST(f.pages_taken AS BIGINT) AS pages_taken,
       CAST(least(f.acc, 10000) AS BIGINT) AS reviews_accepted, f.stop_reason, t.summary_total_reviews
FROM first_stop f JOIN first_total t USING (app_id)
