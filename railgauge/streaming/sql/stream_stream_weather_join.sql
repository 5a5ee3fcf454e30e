SELECT timestamp_unix, coalesce(len([e FOR e IN lines IF e.status = 'DELAYS']), 0)::INT AS delayed_entries,
       observation_id, time_unix AS timestamp_unix_weather, coalesce(rainy, false)::INT AS raining
FROM {{first_messages}} LEFT JOIN {{earliest_weather}} ON bucket = floor(timestamp_unix / 120)::BIGINT * 120
