SELECT timestamp_unix, oid, timestamp_text, len(lines)::INT AS entry_count, copies, versions
FROM {{first_snapshots}} JOIN (
    SELECT timestamp_unix, count(*) AS copies,
           count(DISTINCT {'lines': [[e.line, e.status, e.raw_text] FOR e IN lines]}) AS versions
    FROM status_snapshots
    GROUP BY timestamp_unix
) USING (timestamp_unix)
