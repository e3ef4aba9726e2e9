WITH p AS (
  SELECT m.variable, m.value
  FROM clean_reviews,
       LATERAL (VALUES ('language', language),
                       ('steam_purchase', CAST(steam_purchase AS VARCHAR)),
                       ('received_for_free', CAST(received_for_free AS VARCHAR)),
                       ('refunded', CAST(refunded AS VARCHAR)),
                       ('written_during_early_access', CAST(written_during_early_access AS VARCHAR)),
                       ('primarily_steam_deck', CAST(primarily_steam_deck AS VARCHAR)),
                       ('votes_funny', CAST(votes_funny AS VARCHAR)),
                       ('comment_count', CAST(comment_count AS VARCHAR))) AS m(variable, value)),
c AS (SELECT variable, value, count(*) AS cnt FROM p WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT variable, value, cnt,
             row_number() OVER (PARTITION BY variable ORDER BY cnt DESC, value COLLATE "C" ASC) AS rk,
             sum(cnt) OVER (PARTITION BY variable) AS n_nonnull,
             count(*) OVER (PARTITION BY variable) AS n_distinct
      FROM c)
SELECT v.variable, coalesce(r.n_nonnull, 0) AS n_nonnull, r.value AS modal_value,
       r.cnt / r.n_nonnull AS modal_share, coalesce(r.n_distinct, 0) AS n_distinct
FROM (VALUES ('language'), ('steam_purchase'), ('received_for_free'), ('refunded'),
             ('written_during_early_access'), ('primarily_steam_deck'), ('votes_funny'),
             ('comment_count')) v(variable)
LEFT JOIN r ON r.variable = v.variable AND r.rk = 1
