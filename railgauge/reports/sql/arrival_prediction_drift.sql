SELECT route,
       CASE WHEN ahead < 120 THEN 'under_2' WHEN ahead < 300 THEN '2_to_5' WHEN ahead < 600 THEN '5_to_10'
            ELSE 'over_10' END AS horizon,
       count(*) AS predictions, avg(drift) AS mean_drift_seconds, avg(abs(drift)) AS mean_abs_drift_seconds,
       avg((abs(drift) <= 60)::INT) AS within_minute_share
FROM (
    SELECT route, arrival_time - timestamp_unix AS ahead,
           arg_max(arrival_time, timestamp_unix) OVER visit - arrival_time AS drift
    FROM {{predictions}}
    WINDOW visit AS (PARTITION BY route, trip_id, stop_id)
    QUALIFY timestamp_unix < max(timestamp_unix) OVER visit
)
GROUP BY ALL
