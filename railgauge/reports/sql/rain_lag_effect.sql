WITH lagged AS (
    SELECT lag_minutes, delay, rainy
    FROM (SELECT *, unnest([0, 10, 30, 60, 120, 180]) AS lag_minutes FROM {{readings}})
    JOIN {{earliest_weather}} ON bucket = floor((timestamp_unix - 60 * lag_minutes) / 120)::BIGINT * 120
)
SELECT lag_minutes, count(*) FILTER (rainy) AS rainy_readings, count(*) FILTER (NOT rainy) AS dry_readings,
       avg(delay) FILTER (rainy) AS rainy_delay_rate, avg(delay) FILTER (NOT rainy) AS dry_delay_rate
FROM unnest([0, 10, 30, 60, 120, 180]) AS lags(lag_minutes) LEFT JOIN lagged USING (lag_minutes)
GROUP BY lag_minutes
