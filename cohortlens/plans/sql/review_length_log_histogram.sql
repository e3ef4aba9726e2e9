WITH rows AS (
  SELECT CASE WHEN voted_up THEN 'positive' ELSE 'negative' END AS side,
         greatest(CAST(review_len AS DOUBLE), 1.0) AS v
  FROM features WHERE voted_up IS NOT NULL),
k AS (
  SELECT side, v, CAST(floor(log10(v) * 44 / 3.5) AS INTEGER) AS k0 FROM rows
  WHERE v <= pow(10, 3.5)),
b AS (
  SELECT side, least(CASE WHEN v < pow(10, 3.5 * k0 / 44) THEN k0 - 1
                          WHEN v >= pow(10, 3.5 * (k0 + 1) / 44) THEN k0 + 1 ELSE k0 END, 43) AS bin
  FROM k),
c AS (SELECT side, bin, count(*) AS n FROM b GROUP BY side, bin),
g AS (SELECT s.side, CAST(r.range AS INTEGER) AS bin
      FROM (VALUES ('positive'), ('negative')) s(side), range(44) r),
j AS (SELECT g.side, g.bin, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (side, bin))
SELECT side, bin, pow(10, 3.5 * bin / 44) AS lo, pow(10, 3.5 * (bin + 1) / 44) AS hi, n,
       n / nullif(sum(n) OVER (PARTITION BY side) * (pow(10, 3.5 * (bin + 1) / 44) - pow(10, 3.5 * bin / 44)), 0) AS density
FROM j
