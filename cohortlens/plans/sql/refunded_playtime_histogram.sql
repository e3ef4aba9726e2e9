WITH kept AS (
  SELECT hours_at_review AS x FROM features
  WHERE refunded AND hours_at_review IS NOT NULL AND hours_at_review < 10),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM kept HAVING count(*) > 0),
k AS (
  SELECT x, lo, (hi - lo) / 40 AS w, CAST(floor((x - lo) / ((hi - lo) / 40)) AS INTEGER) AS k0 FROM kept, r),
b AS (
  SELECT least(greatest(CASE WHEN x < lo + k0 * w THEN k0 - 1
                             WHEN x >= lo + (k0 + 1) * w THEN k0 + 1 ELSE k0 END, 0), 39) AS bin,
         count(*) AS n
  FROM k GROUP BY 1)
SELECT g.bin, lo + g.bin * ((hi - lo) / 40) AS lo, lo + (g.bin + 1) * ((hi - lo) / 40) AS hi,
       coalesce(b.n, 0) AS n
FROM r, (SELECT CAST(range AS INTEGER) AS bin FROM range(40)) g
LEFT JOIN b ON b.bin = g.bin
