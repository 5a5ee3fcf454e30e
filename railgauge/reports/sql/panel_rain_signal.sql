SELECT hour_unix, count(*) AS facts, avg(precip_proba_scaled) AS avg_precip_proba_scaled,
       avg(precip_inten_scaled) AS avg_precip_inten_scaled, sum(signal_problem)::BIGINT AS signal_problems
FROM {{facts}}
GROUP BY ALL
