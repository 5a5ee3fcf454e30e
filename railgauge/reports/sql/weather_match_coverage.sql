WITH times AS (
    SELECT DISTINCT timestamp_unix, unnest([60, 90, 120, 300, 600]) AS width_seconds
    FROM status_snapshots
    WHERE timestamp_unix IS NOT NULL
), matched AS (
    SELECT width_seconds, count(time_unix) AS matches
    FROM times LEFT JOIN (SELECT time_unix, unnest([60, 90, 120, 300, 600]) AS width FROM weather_observations)
        ON width = width_seconds AND floor(time_unix / width) = floor(timestamp_unix / width_seconds)
    GROUP BY width_seconds, timestamp_unix
)
SELECT width_seconds, count(matches) AS feed_times, count(*) FILTER (matches = 0) AS unmatched,
       count(*) FILTER (matches = 1) AS matched_once, count(*) FILTER (matches > 1) AS matched_many,
       coalesce(sum(matches), 0)::BIGINT + unmatched AS joined_rows, coalesce(max(matches), 0) AS max_matches
FROM unnest([60, 90, 120, 300, 600]) AS widths(width_seconds) LEFT JOIN matched USING (width_seconds)
GROUP BY width_seconds
