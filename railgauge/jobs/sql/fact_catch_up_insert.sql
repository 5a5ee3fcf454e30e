SELECT line, timestamp_unix AS timestamp_unix_status, status, delay_text, loaded_from
FROM (
    (WITH chosen AS {{first_messages}} SELECT *, 'topic' AS loaded_from, 1 AS turn FROM {{classified_entries}})
    UNION ALL
    (WITH chosen AS {{first_snapshots}} SELECT *, 'store', 2 FROM {{classified_entries}})
)
QUALIFY row_number() OVER (PARTITION BY line, timestamp_unix ORDER BY turn, entry_no) = 1
