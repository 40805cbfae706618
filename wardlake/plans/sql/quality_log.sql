SELECT
    entity AS flow_name,
    ingest_time AS event_time,
    name AS rule_name,
    'COMPLETED' AS status,
    count(*) FILTER (NOT dropped) AS num_output_records,
    count(*) FILTER (dropped) AS dropped_records,
    count(*) FILTER (ok) AS passed_records,
    count(*) FILTER (NOT ok) AS failed_records
FROM (SELECT entity, ingest_time, dropped, unnest(checks, recursive := true) FROM checked_rows)
GROUP BY 1, 2, 3
