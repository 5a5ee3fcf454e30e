SELECT
    timezone('America/New_York', to_timestamp(old_timestamp_unix))::DATE AS local_date,
    count(*) AS snapshots,
    count(*) FILTER (outcome IN ('unreadable', 'skipped_hour', 'repeated_hour')) AS unusable_clock,
    count(*) FILTER (outcome = 'corrected') AS clock_mismatch,
    count(*) FILTER (coalesce(len(lines), 0) = 0) AS no_entries,
    count(*) FILTER (list_unique([[e.line] FOR e IN lines]) < len(lines)) AS repeated_line,
    count(*) FILTER (list_bool_or([coalesce(regexp_matches(e.line, '^$|^ | $'), true) FOR e IN lines]))
        AS bad_line_name,
    count(*) FILTER (list_bool_or([e.status IS NULL FOR e IN lines])) AS missing_status,
    count(*) FILTER (list_bool_or([
        upper(trim(e.status, ' ')) IN ('GOOD SERVICE', 'DELAYS', 'SERVICE CHANGE', 'PLANNED WORK')
        AND e.status != upper(trim(e.status, ' ')) FOR e IN lines])) AS misspelt_status
FROM status_snapshots JOIN {{epoch_backfill}} USING (oid)
GROUP BY 1
