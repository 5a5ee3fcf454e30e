-- Each well-formed correction that names a snapshot, once, with the fields that it supplies.
SELECT DISTINCT
    update_id,
    doc ->> '$._id."$oid"' AS oid,
    json_keys(doc) AS supplied,
    json_transform(doc, '{
        "timestamp": "VARCHAR", "timestamp_unix": "BIGINT",
        "lines": [{"line": "VARCHAR", "status": "VARCHAR", "raw_text": "VARCHAR"}]}') AS fields
FROM (SELECT update_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM snapshot_updates)
WHERE json_type(doc, '$._id."$oid"') = 'VARCHAR'
    AND coalesce(json_type(doc, '$.timestamp'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(doc, '$.timestamp_unix'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(doc, '$.lines'), 'NULL') IN ('NULL', 'ARRAY')
    AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.lines[*]'))
    AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.lines[*].line'))
    AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.lines[*].status'))
    AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.lines[*].raw_text'))
