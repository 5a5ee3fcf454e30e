SELECT
    CASE grouping(line, local_year, local_month)
        WHEN 0 THEN 'line_month' WHEN 1 THEN 'line_year' WHEN 3 THEN 'line'
        WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'total' END AS grain,
    line, local_year, local_month,
    count(*) AS readings, sum(delay)::BIGINT AS delays, sum(service_change)::BIGINT AS service_changes,
    count(*) FILTER (status = 'PLANNED WORK') AS planned_work,
    count(DISTINCT local_time::DATE) FILTER (delay = 1) AS delayed_days
FROM (SELECT *, year(local_time)::INT AS local_year, month(local_time)::INT AS local_month FROM {{readings}})
GROUP BY ROLLUP (line), ROLLUP (local_year, local_month)
HAVING count(*) > 0
