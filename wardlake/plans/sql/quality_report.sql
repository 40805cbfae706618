SELECT
    event_id,
    event_time,
    flow_name,
    key AS member,
    value ->> '$.status' AS status,
    TRY_CAST(regexp_extract(value ->> '$.data_quality.dropped_records', '^-?\d+$') AS BIGINT) AS dropped_records,
    TRY_CAST(regexp_extract(value ->> '$.metrics.num_output_records', '^-?\d+$') AS BIGINT) AS num_output_records,
    nullif(json_normalize(value -> '$.data_quality')::VARCHAR, 'null') AS data_quality,
    nullif(json_normalize(value -> '$.metrics')::VARCHAR, 'null') AS metrics,
    nullif(json_normalize(value -> '$.data_quality.expectations')::VARCHAR, 'null') AS expectations
FROM parsed_events, json_each(document)
WHERE event_type = 'flow_progress' AND json_type(document) = 'OBJECT'
