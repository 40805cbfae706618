SELECT
    update_id,
    flow_name,
    count(*) AS event_count,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    any_value(document ->> '$.flow_progress.status' ORDER BY event_time DESC, event_id DESC) AS final_status,
    coalesce(sum(output), 0)::BIGINT AS output_records,
    coalesce(sum(lost), 0)::BIGINT AS dropped_records
FROM progress_events
WHERE update_id IS NOT NULL AND flow_name IS NOT NULL
GROUP BY 1, 2
