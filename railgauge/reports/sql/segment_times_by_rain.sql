SELECT from_stop, to_stop, rainy::INT AS raining, count(*) AS runs, avg(seconds) AS mean_seconds,
       median(seconds) AS median_seconds
FROM (
    SELECT stop_id AS from_stop, lead(stop_id) OVER w AS to_stop, arrival_time,
           lead(arrival_time) OVER w - arrival_time AS seconds
    FROM {{arrivals}}
    WINDOW w AS (PARTITION BY route, trip_id ORDER BY arrival_time, stop_id)
) JOIN {{earliest_weather}} ON bucket = floor(arrival_time / 120)::BIGINT * 120
WHERE to_stop IS NOT NULL
GROUP BY ALL
