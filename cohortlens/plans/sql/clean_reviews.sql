clean_reviews AS (
  SELECT app_id, recommendationid, language, review, timestamp_created, timestamp_updated,
         voted_up, votes_up, votes_funny, weighted_vote_score, comment_count, steam_purchase,
         received_for_free, refunded, written_during_early_access, primarily_steam_deck,
         steamid, num_games_owned, num_reviews, playtime_forever, playtime_last_two_weeks,
         playtime_at_review, last_played
  FROM (
    SELECT
      TRY_CAST(NULLIF(regexp_extract(file_name, '(\d+)_reviews\.jsonl$', 1), '') AS BIGINT) AS app_id,
      recommendationid, language, review,
      make_timestamp(timestamp_created * 1000000) AS timestamp_created,
      make_timestamp(timestamp_updated * 1000000) AS timestamp_updated,
      voted_up, votes_up, votes_funny,
      CASE WHEN regexp_full_match(trim(weighted_vote_score),
                                  '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(weighted_vote_score) AS DOUBLE) END AS weighted_vote_score,
      comment_count, steam_purchase, received_for_free, refunded,
      written_during_early_access, primarily_steam_deck,
      author.steamid AS steamid, author.num_games_owned AS num_games_owned,
      author.num_reviews AS num_reviews, author.playtime_forever AS playtime_forever,
      author.playtime_last_two_weeks AS playtime_last_two_weeks,
      author.playtime_at_review AS playtime_at_review,
      make_timestamp(author.last_played * 1000000) AS last_played,
      ROW_NUMBER() OVER (PARTITION BY recommendationid ORDER BY file_name, line_no) AS rn
    FROM raw_reviews
    WHERE corrupt_record IS NULL
  ) WHERE rn = 1
)
