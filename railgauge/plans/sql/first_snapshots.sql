-- The first stored snapshot of each feed time.
SELECT * FROM status_snapshots
WHERE timestamp_unix IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timestamp_unix ORDER BY oid) = 1
