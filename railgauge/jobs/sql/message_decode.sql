SELECT
    msg_offset,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN timestamp_unix IS NULL THEN 'no_time' ELSE 'ok' END AS outcome,
    oid,
    timestamp_text,
    timestamp_unix,
    len(lines)::INT AS entry_count,
    CASE WHEN lines IS NOT NULL THEN coalesce(list_sum([length(e.raw_text) FOR e IN lines]), 0)::BIGINT END
        AS text_chars
FROM {{raw_messages}}
