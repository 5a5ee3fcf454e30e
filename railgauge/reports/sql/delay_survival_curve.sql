WITH lengths AS (
    SELECT cause, seconds, count(*) FILTER (end_seen) AS ended, count(*) FILTER (NOT end_seen) AS lost,
           sum(count(*)) OVER (PARTITION BY cause ORDER BY seconds DESC) AS at_risk
    FROM (
        SELECT end_unix - start_unix + 90 AS seconds, end_seen, signal_problem, nypd_related, sick_passenger,
               1 - greatest(signal_problem, nypd_related, sick_passenger) AS other
        FROM {{delay_episodes}}
    ) UNPIVOT (named FOR cause IN (signal_problem, nypd_related, sick_passenger, other))
    WHERE named = 1
    GROUP BY cause, seconds
)
SELECT cause, (seconds + 59) // 60 AS minutes, sum(ended)::BIGINT AS ended, sum(lost)::BIGINT AS lost,
       max(at_risk)::BIGINT AS at_risk, min(share) AS still_delayed
FROM (SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY cause ORDER BY seconds) AS share FROM lengths)
GROUP BY ALL
