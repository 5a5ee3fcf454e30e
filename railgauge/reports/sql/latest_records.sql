SELECT *, max(latest_unix) OVER () - latest_unix AS lag_seconds
FROM (
    (SELECT 'status_snapshots' AS store, timestamp_unix AS latest_unix, oid AS record_id
     FROM status_snapshots ORDER BY timestamp_unix DESC NULLS LAST, oid LIMIT 1)
    UNION ALL
    (SELECT 'weather_observations', time_unix, observation_id::VARCHAR
     FROM weather_observations ORDER BY time_unix DESC NULLS LAST, observation_id LIMIT 1)
    UNION ALL
    (SELECT 'realtime_snapshots', timestamp_unix, snapshot_id::VARCHAR
     FROM realtime_snapshots ORDER BY timestamp_unix DESC NULLS LAST, snapshot_id LIMIT 1)
    UNION ALL
    SELECT 'cursor_log', max(last_timestamp_unix), NULL FROM cursor_log
)
WHERE latest_unix IS NOT NULL
