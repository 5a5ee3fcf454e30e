SELECT hour_unix, count(*) AS facts, count(observation_id) AS with_weather,
       avg(humidity_scaled) AS avg_humidity_scaled, avg(ozone) AS avg_ozone
FROM {{facts}}
GROUP BY ALL
