WITH marked AS (
    SELECT *, NOT coalesce(lag(rainy) OVER w AND time_unix - lag(time_unix) OVER w <= 600, false) AS opens
    FROM {{weather_series}}
    WINDOW w AS (ORDER BY time_unix)
), spells AS (
    SELECT start_unix, max(time_unix) AS end_unix, count(*) AS observations
    FROM (SELECT *, max(CASE WHEN opens THEN time_unix END) OVER (ORDER BY time_unix) AS start_unix FROM marked
          WHERE rainy)
    GROUP BY ALL
)
SELECT start_unix, end_unix, observations, avg(delay) FILTER (timestamp_unix < start_unix) AS rate_before,
       avg(delay) FILTER (timestamp_unix BETWEEN start_unix AND end_unix) AS rate_during,
       avg(delay) FILTER (timestamp_unix > end_unix) AS rate_after
FROM spells LEFT JOIN {{readings}} ON timestamp_unix BETWEEN start_unix - 3600 AND end_unix + 3600
GROUP BY ALL
