WITH chosen AS {{first_snapshots}}, enriched AS (
    SELECT oid, count(*) AS messages, count_if(delay = 1) AS delayed, count_if(rainy) AS rainy
    FROM {{classified_entries}} LEFT JOIN {{timed_weather}} ON bucket = floor(timestamp_unix / 120)::BIGINT * 120
    GROUP BY oid
)
SELECT oid, if(timestamp_unix > (SELECT max(last_timestamp_unix) FROM cursor_log), 2, 1) AS run_no, timestamp_unix,
       1::BIGINT AS raw_messages, coalesce(messages, 0) AS enriched_messages,
       coalesce(delayed, 0)::BIGINT AS delayed_messages, coalesce(rainy, 0)::BIGINT AS rainy_messages
FROM status_snapshots LEFT JOIN enriched USING (oid)
