SELECT recommendationid, app_id, hours_at_review, played_after_hrs, review_len,
       log_playtime, log_review_len, log_votes_up, has_funny
FROM features
