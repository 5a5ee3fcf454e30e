-- The first stored realtime snapshot of each route and feed time.
SELECT * FROM realtime_snapshots
WHERE timestamp_unix IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route, timestamp_unix ORDER BY snapshot_id) = 1
