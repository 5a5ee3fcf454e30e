-- The readings that have weather.
SELECT * FROM {{facts}} WHERE line IS NOT NULL AND observation_id IS NOT NULL
