SELECT
    msg_offset,
    timestamp_unix,
    max(timestamp_unix) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_unix,
    high_water_unix - timestamp_unix AS lateness_seconds,
    msg_offset = min(msg_offset) OVER (PARTITION BY timestamp_unix) AS first_copy
FROM {{raw_messages}}
WHERE timestamp_unix IS NOT NULL
QUALIFY lateness_seconds > 18000
