WITH e AS (
  SELECT app_id,
         json_exists(body, '$."' || CAST(app_id AS VARCHAR) || '"') AS found,
         json_extract(body, '$."' || CAST(app_id AS VARCHAR) || '"') AS entry
  FROM app_details),
f AS (
  SELECT app_id, coalesce(found, false) AS found,
         CASE WHEN found THEN CAST(json_extract(entry, '$.success') AS BOOLEAN) END AS success, entry
  FROM e)
SELECT app_id, found, success,
       CASE WHEN success THEN json_extract_string(entry, '$.data.name') END AS name,
       CASE WHEN success THEN json_extract_string(entry, '$.data.type') END AS type,
       CASE WHEN success THEN CAST(json_extract(entry, '$.data.is_free') AS BOOLEAN) END AS is_free,
       CASE WHEN success THEN CAST(json_extract(entry, '$.data.price_overview.final') AS BIGINT) END AS price_final_cents,
       CASE WHEN success AND json_type(entry, '$.data.genres') = 'ARRAY'
            THEN CAST(json_array_length(entry, '$.data.genres') AS INTEGER) END AS genre_count
FROM f
