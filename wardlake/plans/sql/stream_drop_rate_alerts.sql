SELECT
    flow_name,
    event_date,
    coalesce(sum(output), 0)::BIGINT AS output_records,
    coalesce(sum(lost), 0)::BIGINT AS dropped_records,
    dropped_records / nullif(dropped_records + output_records, 0) AS drop_rate,
    coalesce(drop_rate > 0.05, false) AS alert
FROM progress_events
WHERE flow_name IS NOT NULL
GROUP BY 1, 2
