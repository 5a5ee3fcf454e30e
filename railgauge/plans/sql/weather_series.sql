-- The first stored observation of each time.
SELECT * FROM {{timed_weather}}
QUALIFY row_number() OVER (PARTITION BY time_unix ORDER BY observation_id) = 1
