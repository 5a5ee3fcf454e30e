WITH chosen AS (
    SELECT * FROM {{first_messages}} QUALIFY timestamp_unix = max(timestamp_unix) OVER (ORDER BY msg_offset)
), readings AS (
    SELECT * FROM {{classified_entries}}
    WHERE line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY timestamp_unix, line ORDER BY entry_no) = 1
), marked AS (
    SELECT *, NOT coalesce(lag(delay) OVER w = 1 AND timestamp_unix - lag(timestamp_unix) OVER w <= 600, false) AS opens
    FROM readings
    WINDOW w AS (PARTITION BY line ORDER BY timestamp_unix)
), delayed AS (
    SELECT *, max(CASE WHEN opens THEN timestamp_unix END) OVER (PARTITION BY line ORDER BY timestamp_unix)
               AS start_unix
    FROM marked
    WHERE delay = 1
)
SELECT line, start_unix, min(timestamp_unix) FILTER (timestamp_unix >= start_unix + 1800) AS alert_unix,
       count(*) FILTER (timestamp_unix < start_unix + 1800) + 1 AS readings
FROM delayed
GROUP BY line, start_unix
HAVING alert_unix IS NOT NULL
