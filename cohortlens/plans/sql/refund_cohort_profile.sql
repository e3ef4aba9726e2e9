SELECT count(*) FILTER (WHERE refunded) AS n_refunded,
       count(*) FILTER (WHERE refunded) / count(*) AS refunded_share,
       100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE refunded) AS rate_refunded,
       100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE refunded IS NOT TRUE) AS rate_rest,
       100.0 * avg(CAST(voted_up AS INTEGER)) AS rate_all,
       median(playtime_at_review) FILTER (WHERE refunded) AS median_playtime_refunded
FROM clean_reviews
