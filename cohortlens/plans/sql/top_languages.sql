SELECT CAST(row_number() OVER (ORDER BY n DESC, language COLLATE "C" ASC) AS INTEGER) AS rank,
       language, n, 100.0 * n / sum(n) OVER () AS share
FROM (SELECT language, count(*) AS n FROM clean_reviews WHERE language IS NOT NULL GROUP BY language)
QUALIFY rank <= 8
