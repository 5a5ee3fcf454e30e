WITH patches AS (
    SELECT oid,
           arg_max(fields, update_id) FILTER (list_contains(supplied, 'timestamp')) AS for_text,
           arg_max(fields, update_id) FILTER (list_contains(supplied, 'timestamp_unix')) AS for_time,
           arg_max(fields, update_id) FILTER (list_contains(supplied, 'lines')) AS for_lines
    FROM {{usable_updates}} GROUP BY oid
), corrected AS (
    SELECT oid,
           if(for_text IS NULL, timestamp_text, for_text.timestamp) AS timestamp_text,
           if(for_time IS NULL, timestamp_unix, for_time.timestamp_unix) AS timestamp_unix,
           if(for_lines IS NULL, lines, for_lines.lines) AS lines
    FROM status_snapshots LEFT JOIN patches USING (oid)
), due AS (
    WITH status_snapshots AS (SELECT * FROM corrected) SELECT * FROM {{facts}}
)
SELECT coalesce(due.line, was.line) AS line, coalesce(due.timestamp_unix, was.timestamp_unix) AS timestamp_unix_status,
       CASE WHEN was.oid IS NULL THEN 'inserted' WHEN due.oid IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
       was.status AS old_status, due.status AS new_status, due.timestamp_text, due.delay_text, due.timestamp_unix_weather
FROM {{first_entries}} was FULL JOIN due ON was.timestamp_unix = due.timestamp_unix AND was.line IS NOT DISTINCT FROM due.line
WHERE change_kind != 'updated' OR was.timestamp_text IS DISTINCT FROM due.timestamp_text
    OR was.status IS DISTINCT FROM due.status OR was.delay_text IS DISTINCT FROM due.delay_text
