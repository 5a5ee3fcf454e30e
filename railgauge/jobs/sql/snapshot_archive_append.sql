SELECT
    timezone('America/New_York', to_timestamp(timestamp_unix))::DATE AS local_date,
    count(*) AS snapshots,
    count(DISTINCT timestamp_unix) AS feed_times,
    coalesce(sum(len(lines)), 0)::BIGINT AS entries,
    coalesce(sum(list_sum([length(e.raw_text) FOR e IN lines])), 0)::BIGINT AS text_chars,
    min(oid) AS first_oid,
    max(oid) AS last_oid
FROM status_snapshots
GROUP BY 1
