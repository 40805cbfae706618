SELECT DISTINCT
    call_id,
    path_parameters[1] AS full_name,
    '/2.1/unity-catalog/tables/' || coalesce(full_name, '')
        || if(query_parameters IS NULL, '', '?' || coalesce(list_aggregate(query_parameters, 'string_agg', '&'), ''))
        AS request_path
FROM api_calls
WHERE http_method = 'GET' AND resource = 'tables' AND len(path_parameters) = 1
