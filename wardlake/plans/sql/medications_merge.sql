SELECT
    * EXCLUDE (row_id, file_metadata, ingest_time, in_batch),
    row_id,
    CASE
        WHEN bool_and(in_batch) OVER same_key THEN 'inserted'
        WHEN in_batch THEN 'updated'
        WHEN bool_or(in_batch) OVER same_key THEN 'kept'
        ELSE 'untouched'
    END AS action
FROM (SELECT *, ingest_time >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AS in_batch FROM medications_stage)
WINDOW same_key AS (PARTITION BY medication_start_date, patient_id, payer_id, encounter_id, medication_code)
QUALIFY row_number() OVER (same_key ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1
