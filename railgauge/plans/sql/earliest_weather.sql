-- The earliest observation of each bucket.
SELECT * FROM {{timed_weather}}
QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY time_unix, observation_id) = 1
