SELECT DISTINCT
    * EXCLUDE (details),
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
    TRY_CAST(regexp_extract(document ->> '$.flow_progress.metrics.num_output_records', '^-?\d+$') AS BIGINT) AS output,
    TRY_CAST(regexp_extract(document ->> '$.flow_progress.data_quality.dropped_records', '^-?\d+$') AS BIGINT) AS lost
FROM parsed_events
WHERE event_type = 'flow_progress'
