WITH used AS (
    SELECT fetched_at, (doc -> '$.currently')::MAP(VARCHAR, JSON) AS currently
    FROM {{weather_documents}}
    WHERE json_type(doc, '$.currently') = 'OBJECT'
)
SELECT
    field.key AS field_name,
    CASE coalesce(json_type(field.value), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
    count(*) AS payloads,
    count(*) / (SELECT count(*) FROM used) AS payload_share,
    min(fetched_at) AS first_fetched,
    max(fetched_at) AS last_fetched
FROM (SELECT fetched_at, unnest(map_entries(currently)) AS field FROM used)
GROUP BY 1, 2
