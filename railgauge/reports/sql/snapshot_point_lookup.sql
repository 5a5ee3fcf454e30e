SELECT lookup_unix, oid, timestamp_text, len(lines)::INT AS entry_count
FROM (SELECT last_timestamp_unix AS lookup_unix FROM cursor_log UNION SELECT NULL)
LEFT JOIN status_snapshots ON timestamp_unix IS NOT DISTINCT FROM lookup_unix
QUALIFY row_number() OVER (PARTITION BY lookup_unix ORDER BY oid) = 1
