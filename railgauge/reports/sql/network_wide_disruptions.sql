WITH times AS (
    SELECT timestamp_unix, sum(delay)::INT AS delayed, list(line) FILTER (delay = 1) AS lines
    FROM {{readings}}
    GROUP BY ALL
), marked AS (
    SELECT *, NOT coalesce(lag(delayed) OVER w >= 4 AND timestamp_unix - lag(timestamp_unix) OVER w <= 600, false)
               AS opens
    FROM times
    WINDOW w AS (ORDER BY timestamp_unix)
), severe AS (
    SELECT *, max(CASE WHEN opens THEN timestamp_unix END) OVER (ORDER BY timestamp_unix) AS start_unix
    FROM marked
    WHERE delayed >= 4
)
SELECT start_unix, max(timestamp_unix) AS end_unix, count(*) AS feed_times, max(delayed) AS peak_lines,
       first(timestamp_unix ORDER BY delayed DESC, timestamp_unix) AS peak_unix,
       list_unique(flatten(list(lines)))::INT AS lines_hit
FROM severe
GROUP BY ALL
