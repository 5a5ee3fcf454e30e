WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY oid) AS copies
    FROM {{raw_messages}}
    WHERE oid IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY oid)
)
SELECT oid, coalesce(copies, 0) AS deliveries, CASE
    WHEN stored.oid IS NULL THEN 'orphan'
    WHEN copies IS NULL AND stored.timestamp_unix > ALL (SELECT last_timestamp_unix FROM cursor_log) THEN 'pending'
    WHEN copies IS NULL THEN 'missed'
    WHEN sent.timestamp_unix IS DISTINCT FROM stored.timestamp_unix
        OR [[e.line, e.status, e.raw_text] FOR e IN sent.lines]
           IS DISTINCT FROM [[e.line, e.status, e.raw_text] FOR e IN stored.lines] THEN 'differs'
    WHEN copies > 1 THEN 'repeated'
    ELSE 'ok' END AS verdict
FROM status_snapshots AS stored FULL JOIN sent USING (oid)
