WITH chosen AS (SELECT * FROM status_snapshots)
SELECT oid, entry_no, timestamp_unix, line, status, delay_text, delay, service_change, signal_problem,
       nypd_related, sick_passenger
FROM {{classified_entries}}
