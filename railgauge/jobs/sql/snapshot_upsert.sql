WITH patches AS (
    SELECT
        oid,
        count(*) AS updates,
        arg_max(fields, update_id) FILTER ('timestamp' IN supplied) AS text_patch,
        arg_max(fields, update_id) FILTER ('timestamp_unix' IN supplied) AS time_patch,
        arg_max(fields, update_id) FILTER ('lines' IN supplied) AS lines_patch
    FROM {{usable_updates}}
    GROUP BY oid
), merged AS (
    SELECT
        *,
        stored.oid IS NOT NULL AS was_stored,
        CASE WHEN text_patch IS NULL THEN timestamp_text ELSE text_patch.timestamp END AS new_text,
        CASE WHEN time_patch IS NULL THEN timestamp_unix ELSE time_patch.timestamp_unix END AS new_time,
        CASE WHEN lines_patch IS NULL THEN lines ELSE lines_patch.lines END AS new_lines
    FROM status_snapshots AS stored FULL JOIN patches USING (oid)
)
SELECT
    oid,
    new_text AS timestamp_text,
    new_time AS timestamp_unix,
    len(new_lines)::INT AS entry_count,
    len([e FOR e IN new_lines IF e.status = 'DELAYS'])::INT AS delayed_entries,
    coalesce(updates, 0) AS updates_applied,
    CASE WHEN NOT was_stored THEN 'inserted'
         WHEN new_text IS DISTINCT FROM merged.timestamp_text OR new_time IS DISTINCT FROM merged.timestamp_unix
             OR [[e.line, e.status, e.raw_text] FOR e IN new_lines]
                IS DISTINCT FROM [[e.line, e.status, e.raw_text] FOR e IN lines] THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM merged
