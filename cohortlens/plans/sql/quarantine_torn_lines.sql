SELECT TRY_CAST(NULLIF(regexp_extract(file_name, '(\d+)_reviews\.jsonl$', 1), '') AS BIGINT) AS app_id,
       file_name, line_no, landed_at, corrupt_record
FROM raw_reviews WHERE corrupt_record IS NOT NULL
