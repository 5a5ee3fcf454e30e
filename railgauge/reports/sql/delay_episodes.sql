SELECT line, start_unix, max(timestamp_unix) AS end_unix, count(*) AS readings,
       max(signal_problem) AS signal_problem, max(nypd_related) AS nypd_related, max(sick_passenger) AS sick_passenger,
       bool_and(coalesce(next_unix - timestamp_unix <= 600, false)) AS end_seen
FROM {{episode_readings}}
GROUP BY ALL
