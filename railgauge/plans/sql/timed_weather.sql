-- The observations that have a time, with their bucket and derived measures.
SELECT
    *,
    floor(time_unix / 120)::BIGINT * 120 AS bucket,
    coalesce(contains(lower(summary), 'rain'), false) AS rainy,
    precip_probability * 100 AS precip_proba_scaled,
    precip_intensity * 100 AS precip_inten_scaled,
    humidity * 100 AS humidity_scaled
FROM weather_observations
WHERE time_unix IS NOT NULL
