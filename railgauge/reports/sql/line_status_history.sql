WITH marked AS (
    SELECT *, [status, raw_text] IS DISTINCT FROM lag([status, raw_text]) OVER w AS opens
    FROM {{readings}}
    WINDOW w AS (PARTITION BY line ORDER BY timestamp_unix)
), numbered AS (
    SELECT *, max(CASE WHEN opens THEN timestamp_unix END) OVER (PARTITION BY line ORDER BY timestamp_unix)
               AS valid_from_unix
    FROM marked
)
SELECT line, valid_from_unix, lead(valid_from_unix) OVER (PARTITION BY line ORDER BY valid_from_unix) AS valid_to_unix,
       max(timestamp_unix) AS last_seen_unix, status, raw_text, count(*) AS readings
FROM numbered
GROUP BY line, valid_from_unix, status, raw_text
