SELECT
    event_id,
    row_number() OVER (ORDER BY event_time DESC, event_id) AS position,
    event_time,
    event_type,
    flow_name,
    message,
    json_normalize(document)::VARCHAR AS details_parsed
FROM (SELECT DISTINCT * FROM parsed_events)
