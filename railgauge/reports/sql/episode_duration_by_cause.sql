SELECT cause, count(*) AS episodes, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds, max(seconds) AS max_seconds
FROM (
    SELECT end_unix - start_unix + 90 AS seconds, signal_problem, nypd_related, sick_passenger,
           1 - greatest(signal_problem, nypd_related, sick_passenger) AS other
    FROM {{delay_episodes}}
) UNPIVOT (named FOR cause IN (signal_problem, nypd_related, sick_passenger, other))
WHERE named = 1
GROUP BY cause
