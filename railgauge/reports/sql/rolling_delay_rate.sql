SELECT line, timestamp_unix, count(*) OVER last_hour AS readings_1h, avg(delay) OVER last_hour AS delay_rate_1h,
       count(*) OVER last_day AS readings_24h, avg(delay) OVER last_day AS delay_rate_24h
FROM {{readings}}
WINDOW last_hour AS (PARTITION BY line ORDER BY timestamp_unix RANGE 3599 PRECEDING),
       last_day AS (PARTITION BY line ORDER BY timestamp_unix RANGE 86399 PRECEDING)
