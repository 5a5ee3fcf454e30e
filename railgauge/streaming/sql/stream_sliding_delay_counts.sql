SELECT line, (floor(timestamp_unix / 900)::BIGINT - back) * 900 AS window_start_unix, count(*) AS readings,
       sum(delay)::BIGINT AS delays, sum(service_change)::BIGINT AS service_changes
FROM (SELECT *, unnest(range(4)) AS back FROM {{topic_readings}})
GROUP BY ALL
