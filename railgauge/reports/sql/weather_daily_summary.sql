SELECT timezone('America/New_York', to_timestamp(time_unix))::DATE AS local_date, count(*) AS observations,
       avg(rainy::INT) AS rainy_share, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity_scaled) AS avg_humidity_scaled, avg(ozone) AS avg_ozone,
       coalesce(sum(precip_intensity * gap / 3600) FILTER (gap <= 600), 0) AS precip_inches
FROM (SELECT *, lead(time_unix) OVER (ORDER BY time_unix) - time_unix AS gap FROM {{weather_series}})
GROUP BY 1
