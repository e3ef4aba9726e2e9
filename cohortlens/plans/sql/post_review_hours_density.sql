WITH rows AS (
  SELECT CASE WHEN voted_up THEN 'positive' ELSE 'negative' END AS side,
         least(CAST(floor(least(played_after_hrs, 20) / 0.5) AS INTEGER), 39) AS bin
  FROM features WHERE played_after_hrs IS NOT NULL AND voted_up IS NOT NULL),
c AS (SELECT side, bin, count(*) AS n FROM rows GROUP BY side, bin),
g AS (SELECT s.side, CAST(r.range AS INTEGER) AS bin
      FROM (VALUES ('positive'), ('negative')) s(side), range(40) r),
j AS (SELECT g.side, g.bin, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (side, bin))
SELECT side, bin, bin * 0.5 AS lo, (bin + 1) * 0.5 AS hi, n,
       n / nullif(sum(n) OVER (PARTITION BY side) * 0.5, 0) AS density
FROM j
