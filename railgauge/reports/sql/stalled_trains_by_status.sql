WITH sightings AS (
    SELECT line, timestamp_unix AS seen_unix, timestamp_unix - max(vehicle.moved_at) > 300 AS is_stalled
    FROM (SELECT route, timestamp_unix, unnest(messages).vehicle AS vehicle FROM {{route_polls}})
    JOIN feed_routes USING (route)
    WHERE line IS NOT NULL AND vehicle.trip.trip_id IS NOT NULL AND vehicle.moved_at IS NOT NULL
    GROUP BY line, route, timestamp_unix, vehicle.trip.trip_id
)
SELECT sightings.line, CASE WHEN seen_unix - timestamp_unix <= 600 THEN status END AS board_status,
       count(*) AS sightings, count(*) FILTER (is_stalled) AS stalled, avg(is_stalled::INT) AS stalled_share
FROM sightings ASOF LEFT JOIN {{readings}} AS readings ON sightings.line = readings.line AND seen_unix >= timestamp_unix
GROUP BY 1, 2
