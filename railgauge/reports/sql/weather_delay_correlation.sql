WITH points AS (
    SELECT timestamp_unix, temperature, humidity, ozone, precip_probability, precip_intensity,
           sum(delay) / count(*) AS delay, sum(service_change) / count(*) AS service_change
    FROM {{weather_readings}}
    GROUP BY ALL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY measure, outcome ORDER BY x)
               + (count(*) OVER (PARTITION BY measure, outcome, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY measure, outcome ORDER BY y)
               + (count(*) OVER (PARTITION BY measure, outcome, y) - 1) / 2 AS y_rank
    FROM points
        UNPIVOT (x FOR measure IN (temperature, humidity, ozone, precip_probability, precip_intensity))
        UNPIVOT (y FOR outcome IN (delay, service_change))
), wanted AS (
    SELECT measure, unnest(['delay', 'service_change']) AS outcome
    FROM unnest(['temperature', 'humidity', 'ozone', 'precip_probability', 'precip_intensity']) AS measures(measure)
)
SELECT measure, outcome, count(x) AS points,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM wanted LEFT JOIN ranked USING (measure, outcome)
GROUP BY measure, outcome
