SELECT floor(temperature / 10)::BIGINT * 10 AS band_from, raining, count(*) AS readings, avg(delay) AS delay_rate,
       avg(signal_problem) AS signal_rate
FROM {{weather_readings}}
GROUP BY ALL
