-- Each reading's state, and that of the line's next reading if it follows within ten minutes.
SELECT line, state AS from_state,
       CASE WHEN lead(timestamp_unix) OVER w - timestamp_unix <= 600 THEN lead(state) OVER w END AS to_state
FROM (
    SELECT *, CASE WHEN status IN ('GOOD SERVICE', 'DELAYS', 'SERVICE CHANGE', 'PLANNED WORK') THEN status
                   ELSE 'OTHER' END AS state
    FROM {{readings}}
)
WINDOW w AS (PARTITION BY line ORDER BY timestamp_unix)
