SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY delays DESC, line))::INT AS place,
       line, delays, delay_rate, delays / sum(delays) OVER (PARTITION BY month_start) AS month_share
FROM (
    SELECT date_trunc('month', local_time)::DATE AS month_start, line, sum(delay)::BIGINT AS delays,
           avg(delay) AS delay_rate
    FROM {{readings}}
    GROUP BY ALL
)
WHERE delays > 0
QUALIFY place <= 3
