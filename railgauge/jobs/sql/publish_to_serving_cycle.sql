SELECT line, timestamp_unix_status, to_timestamp(timestamp_unix_status) AS formatted_ts, status,
       timestamp_unix_weather, delay_text, delay, service_change, raining, precip_proba_scaled,
       precip_inten_scaled, humidity_scaled, signal_problem, nypd_related, sick_passenger
FROM {{facts}}
WHERE timestamp_unix > ALL (SELECT last_timestamp_unix FROM cursor_log)
