-- Each raw message with whether it is well-formed, and its fields if it is.
WITH parsed AS (
    SELECT msg_offset, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS doc FROM status_messages
), checked AS (
    SELECT *, coalesce(
        json_type(doc) = 'OBJECT'
        AND coalesce(json_type(doc, '$.timestamp'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(doc, '$.oid'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(doc, '$.timestamp_unix'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(doc, '$.lines'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.lines[*]'))
        AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.lines[*].line'))
        AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.lines[*].status'))
        AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.lines[*].raw_text')), false) AS well_formed
    FROM parsed
)
SELECT msg_offset, well_formed, fields.oid, fields.timestamp AS timestamp_text, fields.timestamp_unix, fields.lines
FROM (
    SELECT *, json_transform(CASE WHEN well_formed THEN doc END, '{
        "oid": "VARCHAR", "timestamp": "VARCHAR", "timestamp_unix": "BIGINT",
        "lines": [{"line": "VARCHAR", "status": "VARCHAR", "raw_text": "VARCHAR"}]}') AS fields
    FROM checked
)
