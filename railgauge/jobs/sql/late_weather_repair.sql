WITH on_time AS (
    SELECT * FROM {{timed_weather}}
    WHERE epoch_us(stored_at) <= (time_unix + 3600) * 1000000
    QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY time_unix, observation_id) = 1
)
SELECT line, timestamp_unix_status, on_time.observation_id AS old_observation_id,
       facts.observation_id AS new_observation_id, coalesce(on_time.rainy, false)::INT AS old_raining,
       raining AS new_raining
FROM {{facts}} AS facts LEFT JOIN on_time USING (bucket)
WHERE facts.observation_id IS DISTINCT FROM on_time.observation_id
