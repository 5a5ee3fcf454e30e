WITH chosen AS {{first_snapshots}}
SELECT timestamp_unix AS timestamp_unix_status, entry_no, observation_id,
       floor(timestamp_unix / 120)::BIGINT * 120 AS rounded_timestamp, line, status,
       time_unix AS timestamp_unix_weather, summary, temperature
FROM {{classified_entries}} LEFT JOIN {{timed_weather}} ON bucket = floor(timestamp_unix / 120)::BIGINT * 120
