SELECT
    call_id,
    if(kind = 'ARRAY', TRY_CAST(key AS INT), row_number() OVER (PARTITION BY call_id ORDER BY key) - 1)::INT AS pos,
    if(kind = 'OBJECT', key, NULL) AS member_name,
    coalesce(json_normalize(value)::VARCHAR, 'null') AS member_json
FROM (SELECT *, json_type(reply, '$.properties') AS kind FROM replies), json_each(reply, '$.properties')
WHERE kind IN ('OBJECT', 'ARRAY')
