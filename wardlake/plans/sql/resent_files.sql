SELECT
    run_name,
    entity,
    len(content) AS data_lines,
    first(run_name) OVER (PARTITION BY entity, content ORDER BY file_time, run_name) AS original_run,
    original_run <> run_name AS is_resend
FROM (
    SELECT run_name, entity, file_time, list(value ORDER BY value) AS content
    FROM headed_lines
    WHERE is_data
    GROUP BY ALL)
