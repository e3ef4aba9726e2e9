SELECT cap,
       CAST(median(review_len) FILTER (WHERE voted_up) AS DOUBLE) AS median_pos_raw,
       CAST(median(review_len) FILTER (WHERE NOT voted_up) AS DOUBLE) AS median_neg_raw,
       CAST(median(least(review_len, cap)) FILTER (WHERE voted_up) AS DOUBLE) AS median_pos_clipped,
       CAST(median(least(review_len, cap)) FILTER (WHERE NOT voted_up) AS DOUBLE) AS median_neg_clipped
FROM features, (SELECT CAST(quantile_cont(review_len, 0.9) AS DOUBLE) AS cap FROM features) q
GROUP BY cap
