WITH checked AS (
    SELECT payload_id, doc, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, '$.currently') IS DISTINCT FROM 'OBJECT'
            OR NOT list_bool_and(json_exists(doc, ['$.minutely.summary', '$.latitude', '$.longitude', '$.timezone']))
        THEN 'missing_key' END AS reject_reason
    FROM {{weather_documents}}
), leaves AS (
    SELECT payload_id, path, doc ->> path AS text, json_type(doc, path) AS kind
    FROM checked, unnest([
        '$.currently.time', '$.currently.summary', '$.currently.precipProbability', '$.currently.precipIntensity',
        '$.currently.humidity', '$.currently.temperature', '$.currently.ozone', '$.minutely.summary',
        '$.latitude', '$.longitude', '$.timezone']) AS paths(path)
    WHERE reject_reason IS NULL
), typed AS (
    SELECT
        payload_id,
        map_from_entries(list((path, CASE WHEN kind = 'VARCHAR' THEN text END))) AS texts,
        map_from_entries(list((path, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN text::BIGINT END))) AS integers,
        map_from_entries(list((path, CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN text::DOUBLE END)))
            AS numbers
    FROM leaves
    GROUP BY payload_id
)
SELECT
    payload_id,
    integers['$.currently.time'] AS time_unix,
    texts['$.currently.summary'] AS summary,
    numbers['$.currently.precipProbability'] AS precip_probability,
    numbers['$.currently.precipIntensity'] AS precip_intensity,
    numbers['$.currently.humidity'] AS humidity,
    numbers['$.currently.temperature'] AS temperature,
    numbers['$.currently.ozone'] AS ozone,
    texts['$.minutely.summary'] AS minute_status,
    numbers['$.latitude'] AS latitude,
    numbers['$.longitude'] AS longitude,
    texts['$.timezone'] AS timezone,
    CASE WHEN reject_reason IS NULL THEN coalesce(array_to_string(list_sort([
        name FOR name IN list_distinct(json_keys(doc, '$.currently')) IF name NOT IN (
            'time', 'summary', 'precipProbability', 'precipIntensity', 'humidity', 'temperature', 'ozone',
            'minute_status', 'latitude', 'longitude', 'timezone')]), ','), '') END AS extra_keys,
    reject_reason
FROM checked LEFT JOIN typed USING (payload_id)
