-- Each line's first entry at each feed time, with the weather of its bucket.
SELECT
    *,
    timestamp_unix AS timestamp_unix_status,
    floor(timestamp_unix / 120)::BIGINT * 120 AS rounded_timestamp,
    floor(timestamp_unix / 3600)::BIGINT * 3600 AS hour_unix,
    time_unix AS timestamp_unix_weather,
    coalesce(rainy, false)::INT AS raining
FROM {{first_entries}} LEFT JOIN {{earliest_weather}} ON bucket = floor(timestamp_unix / 120)::BIGINT * 120
