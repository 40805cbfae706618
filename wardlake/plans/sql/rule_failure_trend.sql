WITH daily AS (
    SELECT
        result ->> '$.dataset' AS dataset,
        result ->> '$.name' AS rule_name,
        event_date,
        coalesce(sum(TRY_CAST(regexp_extract(result ->> '$.passed_records', '^-?\d+$') AS BIGINT)), 0)::BIGINT
            AS passed_records,
        coalesce(sum(TRY_CAST(regexp_extract(result ->> '$.failed_records', '^-?\d+$') AS BIGINT)), 0)::BIGINT
            AS failed_records
    FROM (
        SELECT event_date, unnest(json_extract(document, '$.flow_progress.data_quality.expectations[*]')) AS result
        FROM progress_events)
    WHERE json_type(result, '$.dataset') = 'VARCHAR' AND json_type(result, '$.name') = 'VARCHAR'
    GROUP BY 1, 2, 3
)
SELECT
    *,
    failed_records / nullif(passed_records + failed_records, 0) AS failure_rate,
    sum(failed_records) OVER week / nullif(sum(passed_records + failed_records) OVER week, 0) AS failure_rate_7d
FROM daily
WINDOW week AS (PARTITION BY dataset, rule_name ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
