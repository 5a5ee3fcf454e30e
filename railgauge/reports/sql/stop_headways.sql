SELECT route, stop_id, count(*) AS headways, avg(gap) AS mean_seconds, max(gap) AS max_seconds,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_seconds
FROM (SELECT *, arrival_time - lag(arrival_time) OVER (PARTITION BY route, stop_id ORDER BY arrival_time) AS gap
      FROM {{arrivals}})
WHERE gap <= 3600
GROUP BY ALL
