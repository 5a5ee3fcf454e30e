WITH clocks AS (
    SELECT *, CASE WHEN regexp_full_match(tidy, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2])(:[0-5]?\d){2} [AP]M')
                   THEN try_strptime(tidy, '%m/%d/%Y %I:%M:%S %p') END AS wall
    FROM (SELECT *, upper(trim(regexp_replace(timestamp_text, '\s+', ' ', 'g'))) AS tidy FROM status_snapshots)
), instants AS (
    -- The instants, under either offset, at which the clock shows that time.
    SELECT *, [
        epoch(wall)::BIGINT + 3600 * behind FOR behind IN [4, 5]
        IF timezone('America/New_York', to_timestamp(epoch(wall) + 3600 * behind)) = wall] AS epochs
    FROM clocks
)
SELECT
    oid,
    timestamp_text,
    instants.timestamp_unix AS old_timestamp_unix,
    CASE WHEN len(epochs) = 1 THEN epochs[1] ELSE instants.timestamp_unix END AS timestamp_unix,
    CASE WHEN wall IS NULL THEN 'unreadable' WHEN len(epochs) = 0 THEN 'skipped_hour'
         WHEN len(epochs) = 2 THEN 'repeated_hour' WHEN instants.timestamp_unix IS NULL THEN 'filled'
         WHEN instants.timestamp_unix != epochs[1] THEN 'corrected' ELSE 'unchanged' END AS outcome,
    len(lines)::INT AS entry_count
FROM instants
