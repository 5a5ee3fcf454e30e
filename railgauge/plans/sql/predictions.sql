-- One prediction per trip, stop and feed time.
SELECT route, trip_id, stop_id, timestamp_unix, max(arrival_time) AS arrival_time
FROM (
    SELECT route, timestamp_unix, entity.trip_update.trip.trip_id AS trip_id,
           unnest(entity.trip_update.stop_time_update, recursive := true)
    FROM (SELECT route, timestamp_unix, unnest(messages) AS entity FROM realtime_snapshots)
)
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND arrival_time IS NOT NULL AND timestamp_unix IS NOT NULL
GROUP BY ALL
