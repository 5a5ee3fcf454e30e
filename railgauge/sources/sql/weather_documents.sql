-- Each weather payload with its body as JSON, or null if that is not an object.
SELECT payload_id, fetched_at, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS doc
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM weather_payloads)
