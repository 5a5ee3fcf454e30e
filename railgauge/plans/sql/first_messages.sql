-- The first well-formed raw message of each feed time.
SELECT * FROM {{raw_messages}}
WHERE timestamp_unix IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timestamp_unix ORDER BY msg_offset) = 1
