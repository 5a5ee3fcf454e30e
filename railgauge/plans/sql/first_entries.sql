-- The first entry of each line, the null line included, at each feed time.
WITH chosen AS {{first_snapshots}}
SELECT *, timezone('America/New_York', to_timestamp(timestamp_unix)) AS local_time
FROM {{classified_entries}}
QUALIFY row_number() OVER (PARTITION BY timestamp_unix, line ORDER BY entry_no) = 1
