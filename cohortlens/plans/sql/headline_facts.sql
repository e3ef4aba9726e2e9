SELECT count(*) AS n, count(DISTINCT app_id) AS games, count(DISTINCT language) AS langs,
       100.0 * avg(CAST(voted_up AS INTEGER)) AS overall,
       100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE playtime_at_review < 120) AS sub2_rate,
       100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE playtime_at_review >= 120) AS over2_rate,
       100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE refunded) AS ref_rate,
       CAST(median(played_after_hrs) FILTER (WHERE voted_up) AS DOUBLE) AS after_rec,
       CAST(median(played_after_hrs) FILTER (WHERE NOT voted_up) AS DOUBLE) AS after_non,
       100.0 * avg(CASE WHEN played_after_hrs < 1 THEN 1 WHEN played_after_hrs IS NOT NULL THEN 0 END)
             FILTER (WHERE NOT voted_up) AS stop_non,
       CAST(median(review_len) FILTER (WHERE voted_up) AS DOUBLE) AS len_pos,
       CAST(median(review_len) FILTER (WHERE NOT voted_up) AS DOUBLE) AS len_neg,
       100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE num_games_owned >= 1 AND num_games_owned < 10) AS vet_small,
       100.0 * avg(CAST(voted_up AS INTEGER)) FILTER (WHERE num_games_owned >= 200) AS vet_big
FROM features
