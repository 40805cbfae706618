WITH listed AS (
    SELECT split_part(file_path, '/', 2) AS entity, file_path, modified_at
    FROM file_listing
    WHERE regexp_full_match(
        file_path, 'landing/(patients|encounters|conditions|medications|claims_transactions)/.*\.csv')
),
staged AS (
    SELECT entity, file_path, count(*) AS row_count, min(ingest_time) AS ingested_at
    FROM rule_checks
    WHERE file_path IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    entity,
    file_path,
    CASE WHEN row_count IS NULL THEN 'waiting' WHEN modified_at IS NULL THEN 'gone' ELSE 'ingested' END AS status,
    coalesce(row_count, 0) AS staged_rows,
    floor((epoch_us(ingested_at) - epoch_us(modified_at)) / 1000000)::BIGINT AS lag_seconds
FROM listed
FULL JOIN staged USING (entity, file_path)
