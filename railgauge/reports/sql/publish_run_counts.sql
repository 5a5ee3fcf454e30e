WITH runs AS (
    SELECT last_timestamp_unix AS cursor_unix,
           lag(last_timestamp_unix) OVER (ORDER BY last_timestamp_unix) AS previous_cursor_unix,
           count(*) AS log_entries, min(run_complete_timestamp) AS first_completed
    FROM cursor_log
    GROUP BY last_timestamp_unix
), messages AS MATERIALIZED (SELECT timestamp_unix FROM {{raw_messages}})
SELECT *,
    (SELECT count(*) FROM status_snapshots
     WHERE timestamp_unix <= cursor_unix AND coalesce(timestamp_unix > previous_cursor_unix, true)) AS snapshots_found,
    (SELECT count(*) FROM messages
     WHERE timestamp_unix <= cursor_unix AND coalesce(timestamp_unix > previous_cursor_unix, true)) AS messages_sent
FROM runs
