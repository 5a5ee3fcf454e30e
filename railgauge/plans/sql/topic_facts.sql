-- The first processed message of each line and feed time.
SELECT *, "timestamp" AS timestamp_text
FROM (
    SELECT msg_offset, unnest(json_transform(CASE WHEN json_valid(msg_value) THEN msg_value END, '{
        "rounded_timestamp": "BIGINT", "timestamp_unix_status": "BIGINT", "timestamp_unix_weather": "BIGINT",
        "timestamp": "VARCHAR", "line": "VARCHAR", "status": "VARCHAR", "summary": "VARCHAR",
        "delay_text": "VARCHAR", "temperature": "DOUBLE", "ozone": "DOUBLE", "precip_proba_scaled": "DOUBLE",
        "precip_inten_scaled": "DOUBLE", "humidity_scaled": "DOUBLE", "delay": "INT", "service_change": "INT",
        "raining": "INT", "signal_problem": "INT", "nypd_related": "INT", "sick_passenger": "INT"}'))
    FROM processed_messages
)
WHERE timestamp_unix_status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line, timestamp_unix_status ORDER BY msg_offset) = 1
