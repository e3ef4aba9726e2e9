SELECT count(*) FILTER (WHERE review_len < 20) AS n_short,
       count(*) FILTER (WHERE review_len < 20) / count(*) AS short_share,
       100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE review_len < 20) AS rate_short,
       100.0 * avg(CAST(voted_up AS INTEGER)) AS rate_all
FROM features
