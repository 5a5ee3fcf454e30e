WITH offered AS (
    SELECT 1 AS export_no, * FROM (WITH chosen AS {{first_snapshots}} SELECT * FROM {{classified_entries}})
    UNION ALL
    SELECT 2, * FROM (WITH chosen AS {{first_messages}} SELECT * FROM {{classified_entries}})
), exported AS (
    SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY export_no, timestamp_unix, line ORDER BY entry_no) = 1
)
SELECT export_no, line, timezone('America/New_York', to_timestamp(timestamp_unix))::DATE AS local_date,
       count(*) AS documents, count(DISTINCT timestamp_unix) AS feed_times, sum(delay)::BIGINT AS delays,
       sum(service_change)::BIGINT AS service_changes, count(time_unix) AS with_weather, count(*) FILTER (rainy) AS rainy
FROM exported LEFT JOIN {{earliest_weather}} ON bucket = floor(timestamp_unix / 120)::BIGINT * 120
GROUP BY ALL
