-- Each delayed reading with the start of its episode and the time of its line's next reading.
SELECT *, max(CASE WHEN opens THEN timestamp_unix END) OVER (PARTITION BY line ORDER BY timestamp_unix) AS start_unix
FROM (
    SELECT
        *,
        NOT coalesce(lag(delay) OVER w = 1 AND timestamp_unix - lag(timestamp_unix) OVER w <= 600, false) AS opens,
        lead(timestamp_unix) OVER w AS next_unix
    FROM {{readings}}
    WINDOW w AS (PARTITION BY line ORDER BY timestamp_unix)
)
WHERE delay = 1
