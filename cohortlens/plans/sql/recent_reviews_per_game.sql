SELECT app_id, recommendationid, timestamp_created, CAST(rank AS INTEGER) AS rank
FROM (SELECT app_id, recommendationid, timestamp_created,
             row_number() OVER (PARTITION BY app_id ORDER BY timestamp_created DESC NULLS LAST,
                                recommendationid ASC NULLS LAST) AS rank
      FROM clean_reviews)
WHERE rank <= 500
