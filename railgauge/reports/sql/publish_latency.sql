SELECT timezone('America/New_York', to_timestamp(timestamp_unix))::DATE AS local_date, count(*) AS feed_times,
       median(wait) AS median_seconds, list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(wait) AS max_seconds
FROM (
    SELECT timestamp_unix, floor(epoch(min(sent_at)))::BIGINT - timestamp_unix AS wait
    FROM {{raw_messages}} JOIN status_messages USING (msg_offset)
    WHERE timestamp_unix IS NOT NULL
    GROUP BY timestamp_unix
)
GROUP BY 1
