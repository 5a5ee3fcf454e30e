SELECT hour_unix, count(*) AS facts, avg(temperature) AS avg_temperature,
       sum(service_change)::BIGINT AS service_changes, sum(delay)::BIGINT AS delays
FROM {{facts}}
GROUP BY ALL
