SELECT line, local_time::DATE AS local_date, count(*) AS readings, sum(seconds)::BIGINT AS observed_seconds,
       coalesce(sum(seconds) FILTER (status = 'GOOD SERVICE'), 0)::BIGINT AS good_seconds,
       sum(seconds * delay)::BIGINT AS delayed_seconds, delayed_seconds / observed_seconds AS delayed_share
FROM (
    SELECT *, lead(timestamp_unix) OVER (PARTITION BY line ORDER BY timestamp_unix) - timestamp_unix AS gap,
           CASE WHEN gap <= 600 THEN gap ELSE 90 END AS seconds
    FROM {{readings}}
)
GROUP BY 1, 2
