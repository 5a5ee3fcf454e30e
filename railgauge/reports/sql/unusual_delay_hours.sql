WITH hours AS (
    SELECT floor(timestamp_unix / 3600)::BIGINT * 3600 AS hour_unix, hour(local_time)::INT AS local_hour,
           isodow(local_time) >= 6 AS weekend, avg(delay) AS delay_rate
    FROM {{readings}}
    GROUP BY ALL
)
SELECT *, median(delay_rate) OVER peers AS usual_rate, mad(delay_rate) OVER peers AS spread,
       delay_rate - usual_rate - 4 * spread > 1e-9 AS unusual
FROM hours
WINDOW peers AS (PARTITION BY local_hour, weekend)
