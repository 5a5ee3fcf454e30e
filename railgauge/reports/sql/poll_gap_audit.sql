WITH times AS (
    SELECT 'status' AS series, timestamp_unix AS moment FROM status_snapshots WHERE timestamp_unix IS NOT NULL
    UNION
    SELECT 'weather', time_unix FROM weather_observations WHERE time_unix IS NOT NULL
), gaps AS (
    SELECT series, moment AS from_unix, lead(moment) OVER (PARTITION BY series ORDER BY moment) AS to_unix,
           to_unix - from_unix AS gap_seconds
    FROM times
    QUALIFY gap_seconds > 180
)
SELECT *, gap_seconds // 90 - 1 AS missed_polls,
       (SELECT count(*) FROM times WHERE times.series != gaps.series AND moment > from_unix AND moment < to_unix)
           AS other_series_times
FROM gaps
