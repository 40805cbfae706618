SELECT
    call_id,
    http_method,
    endpoint || '/' || resource
        || if(path_parameters IS NULL, '', '/' || coalesce(list_aggregate(path_parameters, 'string_agg', '/'), ''))
        || if(query_parameters IS NULL, '', '?' || coalesce(list_aggregate(query_parameters, 'string_agg', '&'), ''))
        AS request_path,
    json_normalize(CASE WHEN json_valid(body) THEN body::JSON END)::VARCHAR AS body_json,
    replace(regexp_extract(caller, '^[^@]*'), '.', '-') AS caller_slug
FROM api_calls
