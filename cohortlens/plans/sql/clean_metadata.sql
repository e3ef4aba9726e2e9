clean_metadata AS (
  SELECT
    app_id, appdetails.name AS name, appdetails.type AS type, appdetails.is_free AS is_free,
    appdetails.required_age AS required_age,
    appdetails.price_overview.final / 100.0 AS price_final_usd,
    appdetails.price_overview.initial / 100.0 AS price_initial_usd,
    appdetails.price_overview.discount_percent AS discount_percent,
    coalesce(list_transform(appdetails.genres, lambda g: g.description), []::VARCHAR[]) AS genres,
    appdetails.release_date.coming_soon AS coming_soon,
    appdetails.metacritic.score AS metacritic_score,
    appdetails.recommendations.total AS recommendations_total,
    appdetails.platforms.windows AS platform_windows,
    appdetails.platforms.mac AS platform_mac,
    appdetails.platforms.linux AS platform_linux,
    query_summary.total_positive AS total_positive,
    query_summary.total_negative AS total_negative,
    query_summary.total_reviews AS total_reviews,
    query_summary.review_score AS review_score,
    query_summary.review_score_desc AS review_score_desc,
    CAST(coalesce(try_strptime(trim(appdetails.release_date.date), '%b %-d, %Y'),
                  try_strptime(trim(appdetails.release_date.date), '%-d %b, %Y'),
                  try_strptime(trim(appdetails.release_date.date), '%Y-%m-%d')) AS DATE) AS release_date
  FROM raw_metadata
)
