SELECT delay_text, min(timestamp_unix) AS first_unix, max(timestamp_unix) AS last_unix, count(*) AS readings,
       count(DISTINCT timestamp_unix) AS feed_times, count(DISTINCT line)::INT AS line_count,
       first(line ORDER BY timestamp_unix, line) AS first_line
FROM {{readings}}
WHERE delay_text != ''
GROUP BY ALL
