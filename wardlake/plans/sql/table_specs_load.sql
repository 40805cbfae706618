SELECT
    spec_path,
    document ->> '$.name' AS name,
    document ->> '$.ddl.specification' AS ddl_specification,
    document ->> '$.ddl.clauses' AS ddl_clauses,
    document ->> '$.as_select' AS as_select,
    document ->> '$.pkeys' AS pkeys,
    document ->> '$.sequence_by' AS sequence_by,
    document ->> '$.stored_as' AS stored_as
FROM (SELECT spec_path, CASE WHEN json_valid(spec_json) THEN spec_json::JSON END AS document FROM table_specs)
WHERE starts_with(spec_path, 'specs/')
