SELECT DISTINCT
    event_id,
    coalesce(json_valid(details), false) AS is_json,
    document ->> '$.create_update.cause' AS cause,
    TRY_CAST(regexp_extract(document ->> '$.create_update.full_refresh', '^(true|false)$') AS BOOLEAN) AS full_refresh,
    TRY_CAST(regexp_extract(document ->> '$.flow_progress.metrics.backlog_bytes', '^-?\d+$') AS BIGINT)
        AS backlog_bytes,
    document ->> '$.flow_progress.error.message' AS error_message,
    document ->> '$.flow_progress.data_quality.expectations[0].name' AS first_rule,
    TRY_CAST(
        regexp_extract(document ->> '$.flow_progress.data_quality.expectations[0].failed_records', '^-?\d+$') AS BIGINT
    ) AS first_rule_failed
FROM parsed_events
