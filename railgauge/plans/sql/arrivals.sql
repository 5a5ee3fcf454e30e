-- The last prediction for each trip and stop.
SELECT route, trip_id, stop_id, arg_max(arrival_time, timestamp_unix) AS arrival_time
FROM {{predictions}}
GROUP BY ALL
