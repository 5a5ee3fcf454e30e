WITH facts AS (
    SELECT *, timezone('America/New_York', to_timestamp(timestamp_unix_status))::DATE::VARCHAR AS day
    FROM {{topic_facts}}
), cells AS (
    SELECT day AS bucket, [
        ('temperature', 'temperature', avg(temperature)),
        ('temperature', 'service_change', coalesce(sum(service_change), 0)),
        ('temperature', 'delay', coalesce(sum(delay), 0)),
        ('humidity_ozone', 'humidity_scaled', avg(humidity_scaled)),
        ('humidity_ozone', 'ozone', avg(ozone)),
        ('rain_signal', 'precip_proba_scaled', avg(precip_proba_scaled)),
        ('rain_signal', 'precip_inten_scaled', avg(precip_inten_scaled)),
        ('rain_signal', 'signal_problem', coalesce(sum(signal_problem), 0)),
        ('delay_types', 'signal_problem', coalesce(sum(signal_problem), 0)),
        ('delay_types', 'nypd_related', coalesce(sum(nypd_related), 0)),
        ('delay_types', 'sick_passenger', coalesce(sum(sick_passenger), 0))] AS amounts
    FROM facts GROUP BY 1
    UNION ALL
    SELECT CASE WHEN raining = 1 THEN '1' ELSE '0' END, [
        ('raining', 'delay', coalesce(sum(delay), 0)::DOUBLE),
        ('raining', 'service_change', coalesce(sum(service_change), 0))]
    FROM facts GROUP BY 1
)
SELECT cell[1] AS panel, bucket, cell[2] AS measure, cell[3] AS amount
FROM (SELECT bucket, unnest(amounts) AS cell FROM cells)
