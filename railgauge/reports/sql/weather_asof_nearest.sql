WITH weather AS {{weather_series}}, closest AS (
    SELECT oid, timestamp_unix,
           CASE WHEN earlier.time_unix IS NULL OR later.time_unix - timestamp_unix < timestamp_unix - earlier.time_unix
                THEN later.time_unix ELSE earlier.time_unix END AS time_unix
    FROM status_snapshots
    ASOF LEFT JOIN weather AS earlier ON timestamp_unix >= earlier.time_unix
    ASOF LEFT JOIN weather AS later ON timestamp_unix <= later.time_unix
)
SELECT oid, timestamp_unix, observation_id, time_unix AS timestamp_unix_weather,
       time_unix - timestamp_unix AS gap_seconds, summary, temperature
FROM closest LEFT JOIN weather USING (time_unix)
