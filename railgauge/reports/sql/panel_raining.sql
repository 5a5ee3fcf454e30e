SELECT raining, count(*) AS facts, count(observation_id) AS with_weather, sum(delay)::BIGINT AS delays,
       sum(service_change)::BIGINT AS service_changes, avg(delay) AS delay_rate,
       avg(service_change) AS service_change_rate
FROM {{facts}}
GROUP BY ALL
