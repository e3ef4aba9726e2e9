SELECT m.metric, s.side, count(m.x) AS n,
       100.0 * avg(CASE WHEN m.x < m.lo THEN 1 WHEN m.x IS NOT NULL THEN 0 END) AS share_below,
       100.0 * avg(CASE WHEN m.x > m.hi THEN 1 WHEN m.x IS NOT NULL THEN 0 END) AS share_above
FROM features,
     LATERAL (VALUES ('played_after_hrs', played_after_hrs, 1, 10),
                     ('review_len', CAST(review_len AS DOUBLE), 20, 200)) AS m(metric, x, lo, hi),
     LATERAL (SELECT CASE WHEN voted_up THEN 'positive' WHEN NOT voted_up THEN 'negative' END AS side) AS s
WHERE s.side IS NOT NULL
GROUP BY m.metric, s.side
