WITH strata AS (
    SELECT outcome, count(*) FILTER (rainy) AS wet, count(*) FILTER (NOT rainy) AS dry,
           sum(happened) FILTER (rainy) AS wet_events, sum(happened) FILTER (NOT rainy) AS dry_events
    FROM (SELECT line, local_time, rainy, delay, service_change, delay + service_change AS either
          FROM {{weather_readings}})
        UNPIVOT (happened FOR outcome IN (delay, service_change, either))
    GROUP BY outcome, line, hour(local_time), isodow(local_time) >= 6
    HAVING wet > 0 AND dry > 0
)
SELECT outcome, count(wet) AS strata, coalesce(sum(wet_events), 0)::BIGINT AS rainy_events,
       coalesce(sum(dry_events), 0)::BIGINT AS dry_events,
       sum(wet_events * dry / (wet + dry)) / nullif(sum(dry_events * wet / (wet + dry)), 0) AS risk_ratio
FROM (VALUES ('delay'), ('service_change'), ('either')) AS outcomes(outcome) LEFT JOIN strata USING (outcome)
GROUP BY outcome
