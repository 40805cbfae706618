SELECT
    run_name,
    entity,
    landing_path,
    if(file_path IS NULL, 'copied', 'skipped') AS action,
    if(file_path IS NULL, count(*), NULL) AS line_count,
    if(file_path IS NULL, sum(strlen(value) + 1), NULL)::BIGINT AS byte_count
FROM (SELECT *, 'landing/' || entity || '/' || run_name || '_' || entity || '.csv' AS landing_path FROM csv_lines)
LEFT JOIN file_listing ON file_path = landing_path
GROUP BY run_name, entity, landing_path, file_path
