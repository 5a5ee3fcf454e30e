SELECT route, vehicle.trip.trip_id AS trip_id, min(timestamp_unix) OVER trip AS first_seen_unix,
       timestamp_unix AS last_seen_unix, count(DISTINCT timestamp_unix) OVER trip AS polls,
       vehicle.stop_id, vehicle.current_status, vehicle.moved_at
FROM (SELECT *, generate_subscripts(messages, 1) AS entity_no, unnest(messages).vehicle AS vehicle
      FROM realtime_snapshots)
WHERE vehicle.trip.trip_id IS NOT NULL AND timestamp_unix IS NOT NULL
WINDOW trip AS (PARTITION BY route, vehicle.trip.trip_id)
QUALIFY row_number() OVER (trip ORDER BY timestamp_unix DESC, snapshot_id, entity_no) = 1
