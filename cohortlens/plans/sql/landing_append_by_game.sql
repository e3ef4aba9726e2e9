SELECT TRY_CAST(NULLIF(regexp_extract(file_name, '(\d+)_reviews\.jsonl$', 1), '') AS BIGINT) AS app_id,
       count(*) AS records_written
FROM raw_reviews WHERE corrupt_record IS NULL GROUP BY 1
