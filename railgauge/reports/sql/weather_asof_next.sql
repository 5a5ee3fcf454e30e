SELECT oid, timestamp_unix, observation_id, time_unix AS timestamp_unix_weather,
       time_unix - timestamp_unix AS gap_seconds, summary, temperature
FROM status_snapshots ASOF LEFT JOIN {{weather_series}} ON timestamp_unix < time_unix
