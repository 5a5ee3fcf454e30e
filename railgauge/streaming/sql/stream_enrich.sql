WITH chosen AS {{first_messages}}
SELECT floor(timestamp_unix / 120)::BIGINT * 120 AS rounded_timestamp, timestamp_text,
       timestamp_unix AS timestamp_unix_status, oid, line, status, observation_id,
       time_unix AS timestamp_unix_weather, summary, temperature, ozone, delay_text, delay, service_change,
       coalesce(rainy, false)::INT AS raining, precip_proba_scaled, precip_inten_scaled, humidity_scaled,
       signal_problem, nypd_related, sick_passenger
FROM {{classified_entries}} LEFT JOIN {{timed_weather}} ON bucket = floor(timestamp_unix / 120)::BIGINT * 120
