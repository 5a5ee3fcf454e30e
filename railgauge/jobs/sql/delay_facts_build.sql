SELECT line, timestamp_unix_status, rounded_timestamp, timestamp_text, status, timestamp_unix_weather, summary,
       temperature, ozone, delay_text, delay, service_change, raining, precip_proba_scaled, precip_inten_scaled,
       humidity_scaled, signal_problem, nypd_related, sick_passenger
FROM {{facts}}
