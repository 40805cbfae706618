SELECT *, row_number() OVER (ORDER BY run_name, file_path) AS position
FROM (
    SELECT
        file_path,
        run_name,
        entity,
        entity IN ('encounters', 'claims', 'claims_transactions', 'conditions', 'medications')
            AND 'raw/output/csv/' || run_name || '/data_quality_output/SUCCESS.txt'
                NOT IN (SELECT file_path FROM file_listing) AS needs_corruption,
        landing_path NOT IN (SELECT file_path FROM file_listing) AS needs_landing
    FROM run_files)
WHERE needs_corruption OR needs_landing
