SELECT
    line,
    timestamp_unix_status,
    to_timestamp(timestamp_unix_status) AS formatted_ts,
    strftime(wall, '%Y-%m-%dT%H:%M:%S') || printf('%+03d:00', ((epoch(wall) - timestamp_unix_status) / 3600)::INT)
        AS local_time,
    status, temperature, ozone, delay_text, delay, service_change, raining, precip_proba_scaled,
    precip_inten_scaled, humidity_scaled, signal_problem, nypd_related, sick_passenger
FROM (SELECT *, timezone('America/New_York', to_timestamp(timestamp_unix_status)) AS wall FROM {{topic_facts}})
