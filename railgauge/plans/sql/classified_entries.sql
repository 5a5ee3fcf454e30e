-- The classified entries of the relation "chosen", which the enclosing statement defines.
SELECT
    *,
    CASE WHEN status IN ('GOOD SERVICE', 'PLANNED WORK') THEN NULL
         ELSE regexp_replace(raw_text, '^ +| +$', '', 'g') END AS delay_text,
    coalesce(status = 'DELAYS', false)::INT AS delay,
    coalesce(status = 'SERVICE CHANGE', false)::INT AS service_change,
    coalesce(contains(lower(delay_text), 'signal'), false)::INT AS signal_problem,
    coalesce(contains(lower(delay_text), 'nypd'), false)::INT AS nypd_related,
    coalesce(contains(lower(delay_text), 'sick'), false)::INT AS sick_passenger
FROM (
    SELECT oid, timestamp_text, timestamp_unix,
           generate_subscripts(lines, 1)::INT AS entry_no, unnest(lines, recursive := true)
    FROM chosen
)
