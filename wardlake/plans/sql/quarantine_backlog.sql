WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY encounter_id ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) AS age
    FROM encounters_stage
    WHERE encounter_id IS NOT NULL
)
SELECT
    encounter_id,
    count(*) FILTER (patient_id IS NULL) AS quarantined_rows,
    min(ingest_time) FILTER (patient_id IS NULL) AS first_quarantined_at,
    arg_min(row_id, age) FILTER (patient_id IS NOT NULL) AS current_row_id,
    CASE
        WHEN current_row_id IS NULL THEN 'missing'
        WHEN bool_or(age = 1 AND patient_id IS NULL) THEN 'stale'
        ELSE 'replaced'
    END AS status
FROM ranked
GROUP BY 1
HAVING quarantined_rows > 0
