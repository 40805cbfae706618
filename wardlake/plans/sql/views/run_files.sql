SELECT
    *,
    split_part(file_path, '/', 4) AS run_name,
    split_part(split_part(file_path, '/', 5), '.', 1) AS entity,
    'landing/' || entity || '/' || run_name || '_' || entity || '.csv' AS landing_path
FROM file_listing
WHERE regexp_full_match(file_path, 'raw/output/csv/[^/]+/[^/]*\.csv')
