SELECT line, isodow(local_time)::INT AS iso_weekday, hour(local_time)::INT AS local_hour, count(*) AS readings,
       sum(delay)::BIGINT AS delays, avg(delay) AS delay_rate, avg(delay) / nullif(min(line_rate), 0) AS lift
FROM (SELECT *, avg(delay) OVER (PARTITION BY line) AS line_rate FROM {{readings}})
GROUP BY 1, 2, 3
