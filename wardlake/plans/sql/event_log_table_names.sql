SELECT
    reply ->> '$.full_name' AS full_name,
    reply ->> '$.properties."spark.internal.streaming_table.internal_catalog"' AS internal_catalog,
    reply ->> '$.properties."spark.internal.streaming_table.internal_schema"' AS internal_schema,
    internal_catalog || '.' || internal_schema || '.__event_log' AS event_log_table
FROM replies
WHERE json_type(reply, '$.full_name') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY called_at DESC, call_id DESC) = 1
