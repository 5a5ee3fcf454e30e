-- The readings that reached the raw topic.
WITH chosen AS {{first_messages}}
SELECT * FROM {{classified_entries}}
WHERE line IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timestamp_unix, line ORDER BY entry_no) = 1
