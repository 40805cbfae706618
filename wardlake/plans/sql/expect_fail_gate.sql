SELECT
    file_metadata.file_path,
    count(*) AS row_count,
    count(*) FILTER (encounter_id IS NULL OR encounter_start_date IS NULL) AS violations,
    if(violations > 0, 'FAILED', 'COMPLETED') AS status,
    if(violations > 0, 0, row_count) AS written_rows
FROM encounters_stage
GROUP BY 1
